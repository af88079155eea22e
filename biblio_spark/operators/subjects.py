"""Subject operators: classification codes, keyword splitting, the subjects table and its filters.

A subject is either a code of the Swedish higher-education research-subject
scheme (``inScheme.code == 'uka.se'``) or a free keyword. Keyword labels are
split on the exact separator ``"; "`` into distinct tokens (first occurrence
order). Codes are integers whose level (1, 3 or 5) is the length of the code
as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.fence import computed_once
from biblio_spark.operators.languages import dimension_map, lookup_label, lookup_qid, resolve_codes
from biblio_spark.sources.tables import LINE_KEY

SCHEME_CODE = "uka.se"
KEYWORD_SEPARATOR = "; "
LEVELS = (1, 3, 5)
SUBJECT_KEY = LINE_KEY + ["subject_pos"]


def code_value(code_text: Column) -> Column:
    """Integer value of a code made only of ASCII digits, else NULL."""
    return F.when(code_text.rlike(r"\A[0-9]+\z"), code_text.try_cast("int"))


def code_level(code_text: Column) -> Column:
    """Length of the written code when it is 1, 3 or 5 and the code is numeric."""
    n = F.length(code_text)
    return F.when(code_value(code_text).isNotNull() & n.isin(*LEVELS), n)


def classify_entry(e: Column, i: Column) -> Column:
    scheme = F.coalesce(e["inScheme"]["code"] == F.lit(SCHEME_CODE), F.lit(False))
    code_text = e["code"]
    return F.struct(
        i.cast("bigint").alias("raw_pos"),
        scheme.alias("uka_scheme"),
        F.when(scheme, code_text).alias("code_text"),
        F.when(scheme, code_value(code_text)).alias("uka_code"),
        F.when(scheme, code_level(code_text)).alias("uka_code_level"),
        F.when(scheme, e["prefLabel"]).alias("uka_label"),
        F.when(~scheme, e["prefLabel"]).alias("keyword_label"),
        e["language"]["code"].alias("language_code"),
    )


def classified_list(subject: Column) -> Column:
    return F.transform(subject, classify_entry)


def keyword_tokens(label: Column) -> Column:
    """Distinct tokens of a keyword label, split on the exact string '; '."""
    return F.array_distinct(F.split(label, KEYWORD_SEPARATOR, -1))


def _subject(label, uka_code, level, uka_label, scheme, lang) -> Column:
    return F.struct(
        label.cast("string").alias("label"),
        uka_code.cast("int").alias("uka_code"),
        level.cast("int").alias("uka_code_level"),
        uka_label.cast("string").alias("uka_label"),
        scheme.alias("uka_scheme"),
        lang.cast("string").alias("language_code"),
    )


def subject_list(subject: Column, compat: bool = False) -> Column:
    """The article's subjects in order, each keyword entry replaced in place by its tokens.

    With ``compat`` (legacy output) a keyword label without the separator
    yields no subject at all, so single keywords are lost.
    """
    null = F.lit(None)

    def expand(e: Column) -> Column:
        c = classify_entry(e, F.lit(0))
        is_keyword = ~c["uka_scheme"] & c["keyword_label"].isNotNull()
        lang_or_und = F.coalesce(c["language_code"], F.lit("und"))
        tokens = F.transform(
            keyword_tokens(c["keyword_label"]),
            lambda t: _subject(t, null, null, null, F.lit(False), lang_or_und),
        )
        single = F.array(
            _subject(null, c["uka_code"], c["uka_code_level"], c["uka_label"], c["uka_scheme"], c["language_code"])
        )
        if compat:
            lost = ~c["keyword_label"].contains(KEYWORD_SEPARATOR)
            tokens = F.when(lost, F.filter(tokens, lambda t: F.lit(False))).otherwise(tokens)
        return F.when(is_keyword, tokens).otherwise(single)

    return F.flatten(F.transform(subject, expand))


def _resolved_subject(s: Column, qid: Column, label: Column) -> Column:
    return F.struct(
        s["label"].alias("label"),
        s["uka_code"].alias("uka_code"),
        s["uka_code_level"].alias("uka_code_level"),
        s["uka_label"].alias("uka_label"),
        s["uka_scheme"].alias("uka_scheme"),
        s["language_code"].alias("language_code"),
        qid.alias("language_qid"),
        label.alias("language_label"),
        F.lit(None).cast("string").alias("matched_wikidata_qid"),
        F.lit(False).alias("manually_matched"),
    )


def with_resolved_subjects(
    records: DataFrame, dim: DataFrame, extra: list[str] | None = None, compat: bool = False
) -> DataFrame:
    """Key, id, ``extra`` columns and the nested ``subjects`` list with languages resolved.

    The language dimension is shipped to tasks as a map when it is small
    enough; otherwise subjects are exploded, joined with it and regrouped.
    """
    extra = extra or []
    m = dimension_map(dim)
    if m is not None:
        keep = extra if "instanceOf" in extra else extra + ["instanceOf"]
        with_map = records.select(*LINE_KEY, "id", *keep, m.alias("_language_map"))
        mc = F.col("_language_map")
        subjects = F.transform(
            subject_list(F.col("instanceOf.subject"), compat),
            lambda s: _resolved_subject(s, lookup_qid(mc, s["language_code"]), lookup_label(mc, s["language_code"])),
        )
        return with_map.select(*LINE_KEY, "id", *extra, subjects.alias("subjects"))
    base = records.select(*LINE_KEY, "id", *extra, subject_list(F.col("instanceOf.subject"), compat).alias("_subjects"))
    flat = base.select(*LINE_KEY, F.posexplode("_subjects").alias("_pos", "_s"))
    flat = flat.select(*LINE_KEY, "_pos", "_s", F.col("_s.language_code").alias("_code"))
    flat = resolve_codes(flat, "_code", dim, "_qid", "_label")
    grouped = flat.groupBy(*LINE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("_pos", _resolved_subject(F.col("_s"), F.col("_qid"), F.col("_label")).alias("_r")))).alias("_rs")
    )
    out = base.join(grouped, LINE_KEY, "left")
    subjects = F.when(F.col("_subjects").isNotNull(), F.coalesce(F.transform("_rs", lambda x: x["_r"]), F.array()))
    return out.select(*LINE_KEY, "id", *extra, subjects.alias("subjects"))


def classify_subjects(records: DataFrame) -> DataFrame:
    rows = records.select(*LINE_KEY, F.explode(classified_list(F.col("instanceOf.subject"))).alias("s"))
    return rows.select(
        *LINE_KEY,
        "s.raw_pos",
        "s.uka_scheme",
        "s.uka_code",
        "s.uka_code_level",
        "s.uka_label",
        "s.keyword_label",
        "s.language_code",
    )


def subject_code_levels(records: DataFrame) -> DataFrame:
    rows = records.select(*LINE_KEY, F.explode(classified_list(F.col("instanceOf.subject"))).alias("s"))
    return rows.where("s.uka_scheme").select(*LINE_KEY, "s.raw_pos", "s.code_text", "s.uka_code", "s.uka_code_level")


def split_keywords(records: DataFrame) -> DataFrame:
    rows = records.select(*LINE_KEY, F.explode(classified_list(F.col("instanceOf.subject"))).alias("s"))
    kw = rows.where(~F.col("s.uka_scheme") & F.col("s.keyword_label").isNotNull())
    tokens = kw.select(
        *LINE_KEY,
        "s.raw_pos",
        F.coalesce(F.col("s.language_code"), F.lit("und")).alias("language_code"),
        F.posexplode(keyword_tokens(F.col("s.keyword_label"))).alias("token_pos", "label"),
    )
    return tokens.select(*LINE_KEY, "raw_pos", F.col("token_pos").cast("bigint"), "label", "language_code")


SUBJECT_COLUMNS = [
    "label",
    "uka_code",
    "uka_code_level",
    "uka_label",
    "uka_scheme",
    "language_code",
    "language_qid",
    "language_label",
    "matched_wikidata_qid",
    "manually_matched",
]


def subjects_from_articles(articles: DataFrame) -> DataFrame:
    """Child table rows from an article table holding resolved nested ``subjects``."""
    rows = articles.select(*LINE_KEY, "id", F.posexplode("subjects").alias("subject_pos", "s"))
    return rows.select(
        *LINE_KEY, "id", F.col("subject_pos").cast("bigint"), *[F.col(f"s.{c}").alias(c) for c in SUBJECT_COLUMNS]
    )


def subjects_table(records: DataFrame, dim: DataFrame, compat: bool = False) -> DataFrame:
    """One row per article and subject after keyword splitting, with language resolution."""
    arts = with_resolved_subjects(records, dim, compat=compat)
    # Explode reads the list through a fence: the filter Spark infers from the
    # explode must not be pushed below and rebuild the list a second time.
    return subjects_from_articles(computed_once(arts, LINE_KEY + ["id"], subjects=F.col("subjects")))


# Subject predicates. "Not Swedish" compares the code exactly: a subject
# without a language passes, and so does 'SWE'. With ``compat`` (legacy
# output) the language test always passes, so no subject is filtered out by
# language.
def not_swedish(compat: bool = False) -> Column:
    if compat:
        return F.lit(True)
    return ~F.col("language_code").eqNullSafe(F.lit("swe"))


def check_level(level) -> int:
    if level is None or level not in LEVELS or isinstance(level, bool):
        raise ValueError(f"level must be one of {LEVELS}, got {level!r}")
    return int(level)


def subjects_non_swedish(subjects: DataFrame, compat: bool = False) -> DataFrame:
    return subjects.where(not_swedish(compat))


def keywords_non_swedish(subjects: DataFrame, compat: bool = False) -> DataFrame:
    return subjects.where(not_swedish(compat) & F.col("uka_code").isNull())


def coded_non_swedish(subjects: DataFrame, compat: bool = False) -> DataFrame:
    return subjects.where(not_swedish(compat) & F.col("uka_code").isNotNull())


def coded_non_swedish_at_level(subjects: DataFrame, level: int, compat: bool = False) -> DataFrame:
    lv = check_level(level)
    return coded_non_swedish(subjects, compat).where(F.col("uka_code_level") == lv).withColumn("level", F.lit(lv))


def coded_subjects(subjects: DataFrame) -> DataFrame:
    return subjects.where(F.col("uka_code").isNotNull())


def coded_subjects_at_level(subjects: DataFrame, level: int) -> DataFrame:
    lv = check_level(level)
    return coded_subjects(subjects).where(F.col("uka_code_level") == lv).withColumn("level", F.lit(lv))
