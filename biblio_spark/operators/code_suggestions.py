"""Classification codes suggested for articles without one, by naive Bayes over the words of coded articles.

An article is one row with its list of words. Only the counts learned from the
examples are grouped by word; those of the commonest words are sent to all
tasks, so that articles are scored where they are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.functions.fence import computed_once
from biblio_spark.functions.unicode import nfc
from biblio_spark.operators.articles import abstracts_expr, titles_expr
from biblio_spark.operators.subjects import classified_list, subject_list

TIE = 1e-9
# Most numbers (words times codes) that are sent to every task, 32 MB. Rarer words are joined.
MAX_SENT_GAINS = 4_000_000


def texts_and_codes(records: DataFrame) -> DataFrame:
    """(id, text, codes) of each usable line: titles, abstracts and keywords in one text, and the different three-digit codes."""
    inst = F.col("instanceOf")
    keywords = F.transform(F.filter(subject_list(inst["subject"]), lambda s: ~s["uka_scheme"]), lambda s: s["label"])
    text = F.concat_ws(" ", titles_expr(inst["hasTitle"]), abstracts_expr(inst["summary"]), keywords)
    coded = F.filter(classified_list(inst["subject"]), lambda s: s["uka_code_level"].isin(3, 5))
    codes = F.array_distinct(F.transform(coded, lambda s: F.substring(s["code_text"], 1, 3)))
    return computed_once(records, ["id"], text=text, codes=codes)


def words_and_codes(texts: DataFrame) -> DataFrame:
    """(id, words, codes) of each article: the longest runs of letters in its texts, in lower case, and its codes, each once."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    lines = computed_once(texts.select("id", nfc(F.col("text")).alias("text"), "codes"), ["id"], words=words, codes=F.col("codes"))
    return lines.groupBy("id").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("words", "codes")])


def suggest_codes(articles: DataFrame, targets: DataFrame) -> DataFrame:
    """(id, codes, known_words, suggested_code, score) for each of ``targets``, learned from those of ``articles`` that have codes.

    Both have (id, words, codes). A code scores the logarithm of its share of the
    examples plus, for each word known from them, that of the word's smoothed
    share under the code. What a word adds to the codes that it never occurs with
    depends on the code alone, so only gains over that are kept for each word.
    There are at most a thousand codes, so lists of them stay short.
    """
    examples = articles.where(F.size("codes") > 0)
    of_code = examples.select(F.explode("codes").alias("code")).groupBy("code").count()
    counts = examples.select("words", F.explode("codes").alias("code")).select("code", F.explode("words").alias("word"))
    counts = counts.groupBy("word", "code").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n_examples, n_words = examples.count(), counts.select("word").distinct().count()
    codes = of_code.join(counts.groupBy("code").agg(F.sum("n").alias("total")), "code", "left").orderBy("code").collect()
    if not n_words:
        nothing = [F.lit(0).cast("bigint").alias("known_words"), F.lit(None).cast("string").alias("suggested_code"), F.lit(None).cast("double").alias("score")]
        return targets.select("id", "codes", *nothing)

    summed = _with_summed_gains(targets, counts, [c.code for c in codes], n_words)
    priors, spreads = (F.lit(values) for values in ([math.log(c["count"] / n_examples) for c in codes], [math.log((c.total or 0) + n_words) for c in codes]))
    known = F.get("gains", F.lit(len(codes)))
    scores = F.transform(F.slice("gains", 1, len(codes)), lambda gain, i: gain + F.get(priors, i) - F.col("known_words") * F.get(spreads, i))
    scored = summed.select("id", "codes", "gains", known.cast("bigint").alias("known_words")).select("id", "codes", "known_words", scores.alias("scores"))
    topped = computed_once(scored, ["id", "codes", "known_words", "scores"], top=F.array_max("scores"))
    first = F.array_position(F.transform("scores", lambda s: s > F.col("top") - TIE), True).cast("int") - 1  # the smallest of the codes that tie
    best = topped.select("id", "codes", "known_words", "scores", F.when(F.col("known_words") > 0, first).alias("best"))
    return best.select("id", "codes", "known_words", F.get(F.lit([c.code for c in codes]), "best").alias("suggested_code"), F.get("scores", "best").alias("score"))


def _with_summed_gains(targets: DataFrame, counts: DataFrame, codes: list[str], n_words: int) -> DataFrame:
    """``targets`` with ``gains``: for each code what an article's words add to it, and last the number of known words."""
    place = F.array_position(F.lit(codes), F.col("code")).cast("int") - 1
    entries = F.collect_list(F.struct(place.alias("place"), F.ln(F.col("n") + 1).alias("gain")))
    one_word = F.array(F.struct(F.lit(len(codes)).alias("place"), F.lit(1.0).alias("gain")))
    by_word = counts.groupBy("word").agg(F.sum("n").alias("uses"), F.concat(entries, one_word).alias("entries"))
    most = max(1, MAX_SENT_GAINS // (len(codes) + 1))
    if n_words > most:
        by_word = by_word.checkpoint()
    common = by_word.orderBy(F.desc("uses"), "word").limit(most)
    summed = targets.select("*", _sum_of_gains(common.select("word", "uses", "entries").toArrow(), len(codes) + 1)("words").alias("gains"))
    if n_words <= most:
        return summed
    last = common.orderBy("uses", F.desc("word")).first()
    rare = by_word.where((F.col("uses") < last.uses) | ((F.col("uses") == last.uses) & (F.col("word") > last.word)))
    found = targets.select("id", F.explode("words").alias("word")).join(rare, "word").select("id", F.inline("entries"))
    sums = found.groupBy("id", "place").agg(F.sum("gain").alias("gain")).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("place", "gain"))).alias("more"))
    more = F.transform("gains", lambda gain, i: gain + F.coalesce(F.try_element_at("more", i), F.lit(0.0)))
    return summed.join(sums, "id", "left").withColumn("gains", more).drop("more")


def _sum_of_gains(common: pa.Table, width: int):
    """A function from lists of words to the sums of their entries in ``common``, ``width`` numbers for each list."""
    words, entries = common["word"].combine_chunks(), common["entries"].combine_chunks()
    gains = np.zeros((len(words) + 1, width))  # the last row is that of all other words
    row = np.repeat(np.arange(len(words)), pc.list_value_length(entries).to_numpy())
    gains[row, entries.flatten().field("place").to_numpy()] = entries.flatten().field("gain").to_numpy()

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def sum_of_gains(lists: pa.Array) -> pa.Array:
        rows = pc.fill_null(pc.index_in(lists.flatten(), words), len(words)).to_numpy()
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        sums = np.zeros((len(lists), width))
        for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=False)):
            sums[i] = gains[rows[start:end]].sum(axis=0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1, dtype=np.int32) * width), pa.array(sums.ravel()))

    return sum_of_gains


def share_of_right_codes(suggestions: DataFrame) -> DataFrame:
    """How many articles with known codes got a suggestion, and how many of these are right."""
    right = F.count_if(F.array_contains("codes", F.col("suggested_code")))
    judged = suggestions.agg(F.count(F.lit(1)).alias("articles"), F.count("suggested_code").alias("suggested"), right.alias("right"))
    return judged.withColumn("share_right", F.try_divide("right", "suggested"))
