"""Reports over the article, subject, contributor and affiliation tables:
profiles, samples, anomaly counts, display strings, digests and catalogue
statistics (languages, identifiers, duplicates, keywords, organisations).

Distinct counts and rankings rely on Spark's partial aggregation, so a hot
key (a popular language, member or label) is reduced on the map side before
it is shuffled. Unicode normalisation, the one step without a built-in
function, runs on distinct values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblio_spark.functions.text import WHITE_SPACE_CLASS, strip_ws
from biblio_spark.functions.unicode import nfc
from biblio_spark.operators.contributors import contributor_list
from biblio_spark.operators.language_uses import language_use_codes
from biblio_spark.operators.languages import lookup_label, resolve_codes
from biblio_spark.operators.subjects import classified_list, subject_list
from biblio_spark.operators.topics import labels_with_candidates
from biblio_spark.schemas import IDENTIFIER_COLUMNS
from biblio_spark.sources.tables import LINE_KEY

# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = [
    ("label", "string"),
    ("uka_code", "int"),
    ("uka_code_level", "int"),
    ("uka_label", "string"),
    ("uka_scheme", "boolean"),
    ("language_code", "string"),
    ("language_qid", "string"),
    ("language_label", "string"),
    ("matched_wikidata_qid", "string"),
    ("manually_matched", "boolean"),
]
NUMERIC_PROFILE = ["uka_code", "uka_code_level"]


def profile_subjects(subjects: DataFrame) -> DataFrame:
    """Count, distinct count, most frequent value and, for the two code columns,
    mean, sample std, min, quartiles (linear interpolation) and max."""
    cells = []
    for name, kind in PROFILE_COLUMNS:
        c = F.col(name)
        if kind == "int":
            num = c.cast("double")
        elif kind == "boolean":
            num = c.cast("int").cast("double")
        else:
            num = F.lit(None).cast("double")
        cells.append(F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("v"), num.alias("x")))
    long = subjects.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    counted = long.groupBy("column_name", "v", "x").agg(F.count(F.lit(1)).alias("c"))
    has = F.col("v").isNotNull()
    x = F.col("x")
    c = F.col("c")
    n = F.sum(F.when(has, c))
    sx = F.sum(F.when(has, c.cast("decimal(38,0)") * x.cast("decimal(20,0)")))
    sxx = F.sum(F.when(has, c.cast("decimal(38,0)") * x.cast("decimal(20,0)") * x.cast("decimal(20,0)")))
    quart = F.percentile(F.when(has, x), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), c)
    agg = counted.groupBy("column_name").agg(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("count"),
        F.count("v").cast("bigint").alias("distinct_count"),
        F.min_by("v", F.when(has, F.struct((-c).alias("nc"), x.alias("x"), F.col("v").alias("v")))).alias("top"),
        F.max(F.when(has, c)).cast("bigint").alias("freq"),
        # Sums are exact decimals; they are divided as doubles because decimal
        # division would round the mean and variance to six places.
        (sx.cast("double") / n.cast("double")).alias("mean"),
        ((n * sxx - sx * sx).cast("double") / (n * (n - 1)).cast("double")).alias("var"),
        F.min(F.when(has, x)).alias("min"),
        quart.alias("q"),
        F.max(F.when(has, x)).alias("max"),
    )
    numeric = F.col("column_name").isin(*NUMERIC_PROFILE)
    return agg.select(
        "column_name",
        "count",
        "distinct_count",
        "top",
        "freq",
        F.when(numeric, F.col("mean")).alias("mean"),
        F.when(numeric & (F.col("count") > 1), F.sqrt(F.greatest(F.col("var"), F.lit(0.0)))).alias("std"),
        F.when(numeric, F.col("min")).alias("min"),
        F.when(numeric, F.col("q")[0]).alias("p25"),
        F.when(numeric, F.col("q")[1]).alias("p50"),
        F.when(numeric, F.col("q")[2]).alias("p75"),
        F.when(numeric, F.col("max")).alias("max"),
    )


def sample_rows(df: DataFrame, key: list[str], n: int = 3, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a seeded hash of the key: repeatable on any
    partitioning and equally likely for every row. Runs as a distributed top-n."""
    if n < 0:
        raise ValueError("n must not be negative")
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")


# ------------------------------------------------------------ display strings

NO_LANGUAGE = "no language code found"


def subject_display(s_label, uka_code, level, uka_label, scheme, code, language_label) -> Column:
    lang = F.when(code.isNull(), F.lit(NO_LANGUAGE)).otherwise(language_label)
    coded = F.concat(
        F.lit("UKÄ: "), uka_label, F.lit(" ("), lang, F.lit(")\nUKÄ level "), level.cast("string"),
        F.lit(": "), uka_code.cast("string"), F.lit("\n"),
    )
    keyword = F.concat(F.lit("Non-UKÄ: "), s_label, F.lit(" ("), lang, F.lit(")"))
    return F.when(scheme, F.when(level.isNotNull(), coded)).otherwise(F.when(s_label.isNotNull(), keyword))


def _subject_display_of(s: Column) -> Column:
    return subject_display(
        s["label"], s["uka_code"], s["uka_code_level"], s["uka_label"], s["uka_scheme"], s["language_code"], s["language_label"]
    )


def affiliation_display(name: Column, language_label: Column) -> Column:
    return F.when(name.isNotNull(), F.concat(name, F.lit(" ("), language_label, F.lit(")")))


# ------------------------------------------------------------------ digests


def _not_swedish(s: Column) -> Column:
    return ~s["language_code"].eqNullSafe(F.lit("swe"))


def article_digests(articles: DataFrame, full: bool = True) -> DataFrame:
    """A multi-line key:value report per article, computed inside each row."""

    def v(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    if not full:
        lines = [F.concat(F.lit(f"{k}:"), v(k)) for k in ["id", "doi", "pmid", "scopusid", "url"]]
        return articles.select(*LINE_KEY, F.concat_ws("\n", *lines).alias("digest"))
    subjects = F.coalesce(F.col("subjects"), F.array())

    def at_level(level: int) -> Column:
        picked = F.filter(
            subjects, lambda s: _not_swedish(s) & s["uka_code"].isNotNull() & (s["uka_code_level"] == level)
        )
        return F.array_join(F.transform(picked, _subject_display_of), "; ")

    keywords = F.filter(subjects, lambda s: _not_swedish(s) & s["uka_code"].isNull())
    lines = [
        F.concat(F.lit("id:"), v("id")),
        F.concat(F.lit("titles:"), F.coalesce(F.array_join("titles", "; "), F.lit(""))),
        F.concat(F.lit("url:"), v("url")),
        F.concat(F.lit("doi:"), v("doi")),
        F.concat(F.lit("pmid:"), v("pmid")),
        F.concat(F.lit("scopusid:"), v("scopusid")),
        F.concat(F.lit("non-swedish UKÄ level five subjects: "), at_level(5)),
        F.concat(F.lit("non-swedish UKÄ level three subjects: "), at_level(3)),
        F.concat(F.lit("non-swedish UKÄ level one subjects: "), at_level(1)),
        F.concat(F.lit("non-swedish non-UKÄ subjects: "), F.array_join(F.transform(keywords, _subject_display_of), "; ")),
    ]
    return articles.select(*LINE_KEY, F.concat_ws("\n", *lines).alias("digest"))


# ----------------------------------------------------------- catalogue facts


def articles_per_language(articles: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct ids per work language code, labelled through the language dimension;
    a NULL row for articles without codes."""
    codes = articles.select("id", F.explode_outer(F.when(F.size("language_codes") > 0, F.col("language_codes"))).alias("code"))
    counted = codes.groupBy("code").agg(F.count_distinct("id").alias("articles"))
    return resolve_codes(counted, "code", dim, "_qid", "label").select("code", "label", "articles")


def identifier_coverage(pivoted: DataFrame) -> DataFrame:
    """Per identifier column: lines carrying it, distinct ids among them, distinct values, share of lines."""
    cols = list(IDENTIFIER_COLUMNS.values())
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    long = pivoted.select("id", F.explode(cells).alias("cell")).select("cell.column_name", "cell.value", "id")
    total = pivoted.select(F.count(F.lit(1))).scalar()
    agg = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("lines"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("id"))).cast("bigint").alias("articles"),
        F.count_distinct("value").cast("bigint").alias("distinct_values"),
    )
    return agg.select("column_name", "lines", "articles", "distinct_values", (F.col("lines") / total).cast("double").alias("share"))


def duplicate_record_ids(ok_lines: DataFrame) -> DataFrame:
    """Ids on two or more usable lines: lines, distinct versions (by a SHA-256 of the text),
    distinct members and the first line."""
    g = ok_lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.sha2("value", 256)).alias("versions"),
        F.count_distinct("archive", "member").alias("members"),
        F.min(F.struct("archive", "member", "line_no")).alias("first"),
    )
    return g.where(F.col("lines") >= 2).select(
        "id",
        F.col("lines").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.col("members").cast("bigint"),
        F.col("first.archive").alias("first_archive"),
        F.col("first.member").alias("first_member"),
        F.col("first.line_no").alias("first_line_no"),
    )


def typed_identifier_values(records: DataFrame, types: list[str]) -> DataFrame:
    """Every identifier entry of the given exact types with a value: key, id, type, value."""
    entries = records.select(*LINE_KEY, "id", F.explode("identifiedBy").alias("e"))
    entries = entries.where(F.col("e.`@type`").isin(*types) & F.col("e.value").isNotNull())
    return entries.select(*LINE_KEY, "id", F.col("e.`@type`").alias("type"), F.col("e.value").alias("value"))


def duplicate_dois(records: DataFrame) -> DataFrame:
    dois = typed_identifier_values(records, ["DOI"]).select(*LINE_KEY, "id", F.lower(strip_ws(F.col("value"))).alias("doi"))
    g = dois.groupBy("doi").agg(
        F.count_distinct("id").cast("bigint").alias("ids"),
        F.count_distinct(*LINE_KEY).cast("bigint").alias("lines"),
    )
    return g.where(F.col("ids") >= 2)


def keyword_rows(subjects: DataFrame, non_empty: bool = False) -> DataFrame:
    kw = subjects.where(~F.col("uka_scheme") & F.col("label").isNotNull())
    return kw.where(F.col("label") != "") if non_empty else kw


def top_keywords_per_language(subjects: DataFrame, k: int = 10) -> DataFrame:
    """The k labels used by most distinct ids per subject language (ties by label)."""
    per = keyword_rows(subjects, True).groupBy("language_code", "label").agg(F.count_distinct("id").alias("articles"))
    w = Window.partitionBy("language_code").orderBy(F.col("articles").desc(), F.col("label"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("language_code", F.col("rank").cast("int"), "label", F.col("articles").cast("bigint"))


def articles_per_organisation(affiliations: DataFrame) -> DataFrame:
    rows = affiliations.where(~F.col("linked_to_person") & F.col("name").isNotNull())
    return rows.groupBy("local_identifier", "name").agg(
        F.count_distinct("id").cast("bigint").alias("articles"),
        F.count_distinct(*LINE_KEY, "contributor_pos").cast("bigint").alias("contributors"),
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
    )


def articles_per_orcid(contributors: DataFrame) -> DataFrame:
    rows = contributors.where(F.col("orcid").isNotNull())
    ids = rows.groupBy("orcid").agg(F.count_distinct("id").cast("bigint").alias("articles"))
    names = rows.groupBy("orcid", "full_name").agg(F.count(F.lit(1)).alias("n"))
    has = F.col("full_name").isNotNull()
    forms = names.groupBy("orcid").agg(
        F.count("full_name").cast("bigint").alias("name_forms"),
        F.min_by("full_name", F.when(has, F.struct((-F.col("n")).alias("n"), F.col("full_name")))).alias("most_common_name"),
    )
    return ids.join(forms, "orcid").select("orcid", "articles", "name_forms", "most_common_name")


def approx_distinct_keywords(subjects: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct keyword labels per language by HyperLogLog++; languages whose estimate is
    small are counted exactly so that small counts are never off."""
    kw = keyword_rows(subjects)
    est = kw.groupBy("language_code").agg(
        F.approx_count_distinct("label", rsd).alias("estimate"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    small = est.where(F.col("estimate") < exact_below).select("language_code")
    exact = (
        kw.join(small, kw["language_code"].eqNullSafe(small["language_code"]), "left_semi")
        .select("language_code", "label")
        .distinct()
        .groupBy("language_code")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    ex = exact.select(F.col("language_code").alias("_lc"), "exact")
    out = est.join(ex, est["language_code"].eqNullSafe(ex["_lc"]), "left")
    return out.select("language_code", F.coalesce("exact", "estimate").cast("bigint").alias("distinct_labels"), "rows")


def approx_contributor_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per member: exact article count and max, approximate p50/p90/p99 of contributors per article."""
    q = F.percentile_approx("n_contributors", [0.5, 0.9, 0.99], accuracy)
    g = counts.groupBy("member").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"), q.alias("q"), F.max("n_contributors").cast("bigint").alias("max")
    )
    return g.select(
        "member", "articles", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"), "max",
    )


def pairs_on_ids(items: DataFrame, item_col: str, min_ids: int, a: str, b: str) -> DataFrame:
    """Unordered pairs of items (a < b) that occur together on at least ``min_ids`` ids.

    Items are first reduced to distinct (id, item); items seen on fewer than
    ``min_ids`` ids cannot be in a pair and are dropped before the self-join
    on id. Skewed ids are split by the adaptive skew-join handling.
    """
    distinct = items.select("id", F.col(item_col).alias("item")).distinct()
    if min_ids > 1:
        frequent = distinct.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_ids).select("item")
        distinct = distinct.join(frequent, "item", "left_semi")
    left = distinct.select("id", F.col("item").alias(a))
    right = distinct.select("id", F.col("item").alias(b))
    pairs = left.join(right, "id").where(F.col(a) < F.col(b))
    g = pairs.groupBy(a, b).agg(F.count(F.lit(1)).cast("bigint").alias("articles"))
    return g.where(F.col("articles") >= min_ids)


def keyword_cooccurrence(subjects: DataFrame) -> DataFrame:
    kw = keyword_rows(subjects, True)
    return pairs_on_ids(kw, "label", 2, "label_a", "label_b")


def organisation_collaborations(affiliations: DataFrame) -> DataFrame:
    orgs = affiliations.where(F.col("local_identifier").isNotNull())
    return pairs_on_ids(orgs, "local_identifier", 1, "org_a", "org_b")


def uka_field_rollup(code_levels: DataFrame) -> DataFrame:
    rows = code_levels.where(F.col("uka_code_level").isNotNull()).select(
        "id", F.substring("code_text", 1, 1).alias("field"), "uka_code_level"
    )
    lv = F.col("uka_code_level")
    return rows.groupBy("field").agg(
        F.count_distinct("id").cast("bigint").alias("articles"),
        F.count_distinct(F.when(lv == 1, F.col("id"))).cast("bigint").alias("by_level_1"),
        F.count_distinct(F.when(lv == 3, F.col("id"))).cast("bigint").alias("by_level_3"),
        F.count_distinct(F.when(lv == 5, F.col("id"))).cast("bigint").alias("by_level_5"),
    )


def keyword_label_variants(subjects: DataFrame) -> DataFrame:
    """Normal forms (stripped, lower-cased, NFC) reached by two or more distinct labels."""
    per_label = keyword_rows(subjects).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    normal = per_label.withColumn("normal_form", nfc(F.lower(strip_ws(F.col("label")))))
    g = normal.groupBy("normal_form").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sum("n").cast("bigint").alias("uses"),
        F.min_by("label", F.struct((-F.col("n")).alias("n"), F.col("label"))).alias("most_used"),
    )
    return g.where(F.col("variants") >= 2)


def shared_titles(titles: DataFrame) -> DataFrame:
    """Normalised first titles (NFC, lower-case, white space collapsed) carried by two or more ids."""
    t = titles.where(F.col("first_title").isNotNull())
    distinct_titles = t.select("first_title").distinct()
    normal = distinct_titles.select(
        "first_title",
        strip_ws(F.regexp_replace(F.lower(nfc(F.col("first_title"))), f"{WHITE_SPACE_CLASS}+", " ")).alias("normal_title"),
    )
    joined = t.join(normal, "first_title")
    g = joined.groupBy("normal_title").agg(
        F.count_distinct("id").cast("bigint").alias("ids"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    return g.where(F.col("ids") >= 2)


# ---------------------------------------------------------------- anomalies


ISSUE_KINDS = ["identifier_type", "agent_type", "affiliation_type", "subject_scheme", "uka_code"]


def _issue_array(inst: Column, identified_by: Column) -> Column:
    """(kind, value) for the unexpected shapes found inside one record."""
    def issue(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    ids = F.filter(
        F.coalesce(identified_by, F.array()),
        lambda e: e["@type"].isNull() | ~e["@type"].isin(*IDENTIFIER_COLUMNS.keys()),
    )
    contributions = F.coalesce(inst["contribution"], F.array())
    agents = F.filter(
        contributions,
        lambda c: c["agent"].isNotNull() & ~F.coalesce(c["agent"]["@type"].isin("Person", "Organization"), F.lit(False)),
    )
    affs = F.flatten(F.transform(contributions, lambda c: F.coalesce(c["hasAffiliation"], F.array())))
    odd_affs = F.filter(affs, lambda a: ~F.coalesce(strip_ws(a["@type"]) == "Organization", F.lit(False)))
    subjects = F.coalesce(inst["subject"], F.array())
    schemes = F.filter(subjects, lambda s: s["inScheme"]["code"].isNotNull() & (s["inScheme"]["code"] != "uka.se"))
    classified = F.coalesce(classified_list(inst["subject"]), F.array())
    odd_codes = F.filter(classified, lambda s: s["uka_scheme"] & s["code_text"].isNotNull() & s["uka_code_level"].isNull())
    return F.concat(
        F.transform(ids, lambda e: issue("identifier_type", e["@type"])),
        F.transform(agents, lambda c: issue("agent_type", c["agent"]["@type"])),
        F.transform(odd_affs, lambda a: issue("affiliation_type", a["@type"])),
        F.transform(schemes, lambda s: issue("subject_scheme", s["inScheme"]["code"])),
        F.transform(odd_codes, lambda s: issue("uka_code", s["code_text"])),
    )


def occurrence_counts(records: DataFrame) -> DataFrame:
    """One pass over the records: counts by (kind, value) of the shapes to report,
    language uses (kind 'language_use') and keyword labels (kind 'keyword')."""
    inst = F.col("instanceOf")
    uses = F.transform(language_use_codes(inst), lambda c: F.struct(F.lit("language_use").alias("kind"), c.alias("value")))
    keywords = F.transform(
        F.filter(F.coalesce(subject_list(inst["subject"]), F.array()), lambda s: ~s["uka_scheme"] & s["label"].isNotNull()),
        lambda s: F.struct(F.lit("keyword").alias("kind"), s["label"].alias("value")),
    )
    everything = F.concat(_issue_array(inst, F.col("identifiedBy")), uses, keywords)
    occurrences = records.select(F.explode(everything).alias("o")).select("o.kind", "o.value")
    return occurrences.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))


def audit_anomalies(counts: DataFrame, language_ids: DataFrame, entities: DataFrame) -> DataFrame:
    """Counts by (kind, value) of unknown types, other schemes, odd codes,
    unresolved languages and keywords without a candidate, from ``occurrence_counts``."""
    inside = counts.where(F.col("kind").isin(*ISSUE_KINDS))
    uses = counts.where(F.col("kind") == "language_use").select(F.col("value").alias("code"), "n")
    unresolved = uses.join(language_ids, "code", "left").where(F.col("qid").isNull()).select(
        F.lit("language_unresolved").alias("kind"), F.col("code").alias("value"), "n"
    )
    keywords = counts.where(F.col("kind") == "keyword").select(F.col("value").alias("label"), "n")
    matched = labels_with_candidates(keywords.select("label"), entities)
    no_candidate = keywords.join(matched, "label", "left_anti").select(
        F.lit("keyword_without_candidate").alias("kind"), F.col("label").alias("value"), "n"
    )
    out = inside.unionByName(unresolved).unionByName(no_candidate)
    return out.select("kind", "value", F.col("n").cast("bigint"))


def display_labels_in_row(records: DataFrame, dim_map: Column) -> DataFrame:
    """Display strings of subjects and affiliations in one pass, languages looked up in a shipped map."""
    staged = records.select(*LINE_KEY, "instanceOf", dim_map.alias("_language_map"))
    m = F.col("_language_map")
    inst = F.col("instanceOf")

    def entry(kind: str, pos: Column, sub_pos: Column, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), pos.cast("bigint").alias("pos"), sub_pos.cast("bigint").alias("sub_pos"), text.alias("display"))

    subjects = F.transform(
        F.coalesce(subject_list(inst["subject"]), F.array()),
        lambda s, i: entry(
            "subject", i, F.lit(-1),
            subject_display(s["label"], s["uka_code"], s["uka_code_level"], s["uka_label"], s["uka_scheme"], s["language_code"],
                            lookup_label(m, s["language_code"])),
        ),
    )
    affiliations = F.flatten(
        F.transform(
            F.coalesce(contributor_list(inst["contribution"]), F.array()),
            lambda c: F.transform(
                c["affiliations"],
                lambda a, j: entry(
                    "affiliation", c["contributor_pos"], j,
                    affiliation_display(a["name"], lookup_label(m, F.coalesce(a["language_code"], F.lit("und")))),
                ),
            ),
        )
    )
    out = staged.select(*LINE_KEY, F.explode(F.concat(subjects, affiliations)).alias("d"))
    return out.select("d.kind", *LINE_KEY, "d.pos", "d.sub_pos", "d.display")


def display_labels(subjects: DataFrame, affiliations: DataFrame, dim: DataFrame) -> DataFrame:
    """Report strings of subjects and affiliations."""
    s = subjects.select(
        F.lit("subject").alias("kind"),
        *LINE_KEY,
        F.col("subject_pos").alias("pos"),
        F.lit(-1).cast("bigint").alias("sub_pos"),
        subject_display(
            F.col("label"), F.col("uka_code"), F.col("uka_code_level"), F.col("uka_label"),
            F.col("uka_scheme"), F.col("language_code"), F.col("language_label"),
        ).alias("display"),
    )
    a = affiliations.select(*LINE_KEY, "contributor_pos", "affiliation_pos", "name", F.coalesce("language_code", F.lit("und")).alias("code"))
    a = resolve_codes(a, "code", dim, "_qid", "_label")
    a = a.select(
        F.lit("affiliation").alias("kind"),
        *LINE_KEY,
        F.col("contributor_pos").alias("pos"),
        F.col("affiliation_pos").alias("sub_pos"),
        affiliation_display(F.col("name"), F.col("_label")).alias("display"),
    )
    return s.unionByName(a)
