"""Training examples from conversations: one for each reply.

Every assistant turn becomes an example of its own, with all turns before it as
context, and only that reply is trainable. Turns after the last reply make one
more example without anything trainable, so the examples hold the whole
conversation.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Texts and roles may contain such marks
themselves: in each run of ``<``, any backslashes and ``|``, one backslash is
added, and reading an example takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_IN_ROLE = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE_IN_ROLE))
    return F.concat(F.lit(START), role, F.lit("\n"), escape(turn["text"]), F.lit(END))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars): the examples of each conversation, numbered from 1.

    ``conversations`` has a row per turn: conv_id, turn, role, text. The loss
    mask covers ``loss_chars`` characters from ``loss_start`` (from 0) on. Null
    texts and roles count as empty, rows without a turn number come last, and
    rows of one number go by role and text.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    examples = whole.select("conv_id", "turns", F.posexplode(replies).alias("example", "last"))
    target = F.element_at("turns", F.col("last"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last") - 1), _turn), "")
    reply = F.when(target["role"] == "assistant", F.length(escape(target["text"]))).otherwise(0)
    written = examples.select("conv_id", (F.col("example") + 1).alias("example"), F.concat(context, _turn(target)).alias("text"), reply.alias("loss_chars"))
    loss_start = F.length("text") - len(END) - F.col("loss_chars")
    return written.select("conv_id", "example", "text", loss_start.alias("loss_start"), "loss_chars")


def read_turns(text: Column) -> Column:
    """The (role, text) turns written in an example."""
    blocks = F.split(text, r"<\|im_end\|>\n")

    def read(block: Column) -> Column:
        body = F.substring(block, F.lit(len(START) + 1), F.length(block))
        role = F.substring_index(body, "\n", 1)
        content = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape(F.replace(role, F.lit(LINE_IN_ROLE), F.lit("\n"))).alias("role"), unescape(content).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), read)


def read_loss(text: Column, start: Column, length: Column) -> Column:
    """The trainable text of an example as it was before escaping."""
    return unescape(F.substring(text, start + 1, length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of all text under the loss mask, read back from its examples."""
    loss = F.struct("example", read_loss(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss"))
    read = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(loss)), lambda e: e["loss"]), "").alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
