"""Prefix trie of conversations: which beginnings they share, and how many words that would save.

A node is a sequence of first turns, found in at least one conversation. The
turns of a conversation lie in positional columns, so one ``ROLLUP`` over these
columns gathers all prefixes at once, and ``grouping_id`` tells a node's depth.
Conversations with more turns than columns go on in further rows, each keyed by
the node that the turns before it lead to.

What a whole subtree holds needs no walk through the tree. Each node belongs to
its smallest member; a second rollup adds up, over the members of a node, what
each of them owns from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblio_spark.llm.column_tools import words_of

# Turns in one row of positional columns.
WIDTH = 8
TURNS = [f"turn{i}" for i in range(1, WIDTH + 1)]
# Number of positional columns that a group of the rollup keeps.
KEPT = f"{WIDTH} - bit_count(grouping_id())"
# Rows with fewer turns make groups that reach past their end, and later rows repeat the node above them: neither is a node.
IS_NODE = f"CASE WHEN {KEPT} = 0 THEN start = 0 ELSE get(array({', '.join(TURNS)}), {KEPT} - 1) IS NOT NULL END AS is_node"
PREFIXES = f"FROM {{rows}} GROUP BY start, above1, above2, ROLLUP ({', '.join(TURNS)})"
OWNERS = f"SELECT {IS_NODE}, min(conv_id) AS conv_id, start + {KEPT} AS depth, count(*) AS n_convs, max(n_turns) AS longest {PREFIXES}"
# All members of a group share the turns that lead to its node, so any member's keys are the node's.
NODES = f"""
    SELECT {IS_NODE}, min(conv_id) AS conv_id, start + {KEPT} AS depth, count(*) AS n_convs,
           any_value(get(keys1, {KEPT})) AS key1, any_value(get(keys2, {KEPT})) AS key2,
           any_value(get(keys1, {KEPT} - 1)) AS parent1, any_value(get(keys2, {KEPT} - 1)) AS parent2,
           sum(get(children, {KEPT})) AS n_children, sum(get(leaves, {KEPT})) AS n_leaves, sum(get(saved, {KEPT})) AS saved_tokens
    {PREFIXES}
"""


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role, text. Rows without a turn number come first; rows of one number go by role and text."""
    said = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return said.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "role", "text")


def _keyed_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with a digest, and the 128-bit key of the node that it and the turns before it lead to."""
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    turns = numbered_turns(conversations).select("conv_id", "place", digest.alias("turn"), F.size(words_of(F.col("text"))).alias("words"))
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return turns.select(
        "*",
        F.bit_xor(F.xxhash64("turn", "place")).over(so_far).alias("key1"),
        F.bit_xor(F.xxhash64("place", "turn")).over(so_far).alias("key2"),
        F.max("place").over(whole).alias("n_turns"),
    )


def _positional(turns: DataFrame, turnless: DataFrame, **more: tuple[str, str]) -> DataFrame:
    """A row for each WIDTH turns of a conversation, with their digests as columns.

    Its arrays begin with the value for the node above the first turn and go on
    with those after each turn. ``more`` names further arrays, each with the
    column of the first turn to begin with and the column of all turns to go on with.
    """
    start = (F.col("place") - 1) - (F.col("place") - 1) % WIDTH
    fields = {c for pair in more.values() for c in pair}
    turn = F.struct("place", "turn", "key1", "key2", *sorted(fields))
    rows = turns.groupBy("conv_id", "n_turns", start.alias("start")).agg(F.array_sort(F.collect_list(turn)).alias("t"))
    first = F.get("t", F.lit(0))
    above1 = first["key1"].bitwiseXOR(F.xxhash64(first["turn"], first["place"]))
    above2 = first["key2"].bitwiseXOR(F.xxhash64(first["place"], first["turn"]))
    arrays = {"keys1": F.concat(F.array(above1), F.col("t.key1")), "keys2": F.concat(F.array(above2), F.col("t.key2"))}
    arrays |= {name: F.concat(F.array(first[above]), F.col(f"t.{after}")) for name, (above, after) in more.items()}
    digests = [F.get("t", F.lit(i))["turn"].alias(name) for i, name in enumerate(TURNS)]
    rows = rows.select("conv_id", "n_turns", "start", above1.alias("above1"), above2.alias("above2"), *digests, *[a.alias(name) for name, a in arrays.items()])
    zero = F.lit(0).cast("long")
    at_root = [zero.alias(c) for c in ("n_turns", "start", "above1", "above2")] + [F.array(zero).alias(c) for c in ("keys1", "keys2")]
    return rows.unionByName(turnless.select("conv_id", *at_root), allowMissingColumns=True)


def _member_digests(ends: DataFrame) -> DataFrame:
    """(key1, key2, ends_sha256): digest of the ids, in order and joined by commas, of the conversations that end at a node.

    Ids are first joined piece by piece wherever they lie in the sorted table,
    so the task that hashes a node with very many reads a few long texts.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key1, key2, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])]) if len(ids) else np.arange(0)
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([*map(pa.array, (key1[starts], key2[starts], ids[starts])), pa.array(texts, pa.string())], names=["key1", "key2", "first", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key1, key2, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == (key1, key2):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (key1, key2), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(found.names, d, strict=True)) for d in done], found)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(found.names, (*node, state.hexdigest()), strict=True))], found)

    found = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])
    order = ["key1", "key2", "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "key1 long, key2 long, first long, ids string")
    return pieces.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "first").mapInArrow(digest, "key1 long, key2 long, ends_sha256 string")


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie that the conversations' turns form, from the root without turns on.

    ``conversations`` has a row per turn: conv_id, turn, role, text. ``members``
    may list all conversations (conv_id), to count those without any turn at the
    root too. A node is named by its smallest member and its depth. Returns

    - conv_id, depth; parent_conv_id: the parent's smallest member (null for the root);
    - n_convs: conversations that begin with these turns; n_children;
    - n_leaves: childless nodes in the subtree, the node itself included;
    - saved_tokens: words that storing every shared turn once saves in the subtree;
    - ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, joined by commas.

    Null roles and texts count as empty, rows without a conversation are left
    out, repeated rows are turns of their own. Without any conversation there is
    no node.
    """
    keyed = _keyed_turns(conversations).checkpoint()
    turnless = keyed.select("conv_id").limit(0)
    if members is not None:
        turnless = members.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(keyed, "conv_id", "left_anti").checkpoint()
    spark = conversations.sparkSession
    owners = spark.sql(OWNERS, rows=_positional(keyed, turnless)).where("is_node AND depth > 0").drop("is_node").withColumnRenamed("depth", "place")

    # Of each turn: whether its conversation owns the node, and what it owns from there on.
    rest = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    own, none = F.col("n_convs").isNotNull().cast("long"), F.lit(0).cast("long")
    owned = keyed.join(owners, ["conv_id", "place"], "left").select(
        *keyed.columns,
        own.alias("own"),
        F.lag(own, 1, 0).over(rest).alias("next_own"),
        F.sum(F.coalesce((F.col("n_convs") - 1) * F.col("words"), none)).over(rest).alias("saved"),
        F.sum(F.coalesce((F.col("longest") == F.col("place")).cast("long"), none)).over(rest).alias("leaves"),
    )
    rows = _positional(owned, turnless, saved=("saved", "saved"), leaves=("leaves", "leaves"), children=("own", "next_own"))
    nodes = spark.sql(NODES, rows=rows).where("is_node").checkpoint()

    ends = keyed.where("place = n_turns").select("key1", "key2", "conv_id")
    ends = ends.union(turnless.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_member_digests(ends), ["key1", "key2"], "left").join(parents, ["parent1", "parent2"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.greatest(F.coalesce("n_leaves", F.lit(0)), F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0).cast("long")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
