"""Quality rules that compare a document with the language it is written in.

A document is described by two histograms: the kinds of its characters and its
most common function words. References are the summed histograms of all
documents of each language. A document whose histograms are both near those of
some language reads like text; tables, code, boilerplate and gibberish do not.
The distance is the Jensen-Shannon distance, between 0 and 1. Short documents
vary too much, so each histogram only counts from a minimum length on.

Simple counts of repetition and symbols come with it. Only built-in expressions
are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.llm.column_tools import let, word_run_hashes, words_of
from biblio_spark.llm.row_results import quoted

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "ein",
    "de", "la", "le", "et", "les", "des", "un", "que", "pour",
    "el", "y", "los", "por", "las", "con", "una", "es", "en",
]
MAX_LANGUAGES = 50
MIN_WORDS_CHARACTERS = 20
MIN_WORDS_COMMON = 100
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.4


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``REPEAT_WORDS`` words that occur twice or more, first occurrences included."""
    runs = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: word_run_hashes(h, REPEAT_WORDS))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            def again(i: Column) -> Column:
                own = F.get(s, i)["h"]
                return F.coalesce(F.get(s, i - 1)["h"] == own, F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == own, F.lit(False))

            return F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), F.size(s) - 1), again), lambda i: F.get(s, i)["i"]))

        def length(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, k + 1) - at, F.lit(REPEAT_WORDS))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(placed, repeats), length)

    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def document_statistics(text: Column) -> Column:
    """Counts and histograms of one text as a struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    white, symbols, capitals = _count(text, WHITE), _count(text, SYMBOLS), _count(text, string.ascii_uppercase)
    digits = _count(text, string.digits)
    signs = _count(text, "".join(sorted(set(string.punctuation) - set(SYMBOLS))))

    def with_words(words: Column) -> Column:
        common = let(F.filter(words, lambda w: w.isin(COMMON_WORDS)), lambda found: F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda c: F.size(F.filter(found, lambda w: w == c))))
        used = lambda counts: F.aggregate(counts, F.lit(0), lambda a, b: a + b)
        other = let(common, lambda c: F.concat(c, F.array(F.greatest(F.lit(0), F.size(words) - used(c)))))
        return F.struct(F.size(words).cast("bigint").alias("n_words"), _repeated_words(words).cast("bigint").alias("n_repeat_words"), other.alias("common"))

    return F.struct(
        let(words_of(text), with_words).alias("words"),
        (F.length(text) - white).cast("bigint").alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        F.array(white, symbols, capitals, digits, signs, F.length(text) - white - symbols - capitals - digits - signs).alias("characters"),
    )


def distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram to a reference distribution."""

    def of_shares(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        part = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return (part(p) + part(q)) / 2

    def summed(total: Column) -> Column:
        parts = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: of_shares(c / total, q))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))

    return let(F.greatest(F.lit(1), F.aggregate(counts, F.lit(0), lambda a, b: a + b)), summed)


def language_references(statistics: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Character and word distributions of each language, from all its documents; at most ``MAX_LANGUAGES``, largest first.

    ``statistics`` has the columns language and s (``document_statistics``).
    """
    n_characters, n_common = 6, len(COMMON_WORDS) + 1
    sums = [F.sum(F.get("s.characters", F.lit(i))).alias(f"c{i}") for i in range(n_characters)]
    sums += [F.sum(F.get("s.words.common", F.lit(i))).alias(f"w{i}") for i in range(n_common)]
    rows = statistics.where("language is not null").groupBy("language").agg(F.count(F.lit(1)).alias("n"), *sums)
    found = []
    for row in rows.orderBy(F.desc("n"), "language").limit(MAX_LANGUAGES).collect():
        parts = [[row[f"c{i}"] for i in range(n_characters)], [row[f"w{i}"] for i in range(n_common)]]
        if all(map(sum, parts)):
            found.append(tuple([value / sum(part) for value in part] for part in parts))
    return found


def judge_quality(documents: DataFrame, text_column: str = "text", language_column: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with counts, ``base_failed``, both distances to the nearest language, and ``kept``.

    ``base_failed`` marks documents under 20 words or with over 30 % of their
    words in repeated runs. ``kept`` is false for these and for documents too far
    from every language. The language column only builds the references; where
    no document names a language, only the base rules judge. Kept columns named
    like a result are replaced by it.
    """
    names = list(documents.columns if keep is None else keep)
    row = F.struct(*[F.col(quoted(c)).alias(c) for c in names])
    text, language = F.col(quoted(text_column)), F.col(quoted(language_column))
    statistics = documents.select(row.alias("row"), language.alias("language"), document_statistics(text).alias("s")).checkpoint()
    references = language_references(statistics)

    def nearest(part: int, counts: str) -> Column:
        distances = [distance(F.col(counts), reference[part]) for reference in references]
        return F.array_min(F.array(*distances)) if distances else F.lit(0.0)

    n_words = F.col("s.words.n_words")
    failed = (n_words < MIN_WORDS) | (F.col("s.words.n_repeat_words") * 100 > n_words * MAX_REPEATED_PERCENT)
    odd_characters = (n_words >= MIN_WORDS_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    odd_words = (n_words >= MIN_WORDS_COMMON) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    results = {
        "n_words": n_words,
        "word_chars": F.col("s.word_chars"),
        "n_symbols": F.col("s.n_symbols"),
        "n_dup_lines": F.col("s.n_dup_lines"),
        "n_repeat_words": F.col("s.words.n_repeat_words"),
        "base_failed": failed,
        "kept": ~failed & ~odd_characters & ~odd_words,
        "character_distance": F.col("character_distance"),
        "word_distance": F.col("word_distance"),
    }
    judged = statistics.select("row", "s", nearest(0, "s.characters").alias("character_distance"), nearest(1, "s.words.common").alias("word_distance"))
    columns = {c: F.col("row")[c] for c in names} | results
    return judged.select(*[column.alias(name) for name, column in columns.items()])
