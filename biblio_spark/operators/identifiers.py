"""Standard forms of publication and person identifiers, with their check digits verified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.text import WHITE_SPACE_CLASS, strip_ws
from biblio_spark.sources.tables import LINE_KEY

PUBLICATION_KINDS = ["DOI", "ISBN", "ISSN"]
NO_SPACE = "[^" + WHITE_SPACE_CLASS[1:]

DOI_PATTERN = rf"(?i)^(?:doi:|https?://(?:dx\.)?doi\.org/)?(10\.[0-9.]+/{NO_SPACE}+)$"
ORCID_PATTERN = rf"(?i)^(?:{NO_SPACE}*/)?([0-9]{{4}}-[0-9]{{4}}-[0-9]{{4}}-[0-9]{{3}}[0-9X])$"
ISSN_PATTERN = "(?i)^([0-9]{4}-?[0-9]{3}[0-9X])$"
ISBN_10_PATTERN = "(?i)^([0-9]{9}[0-9X])$"
ISBN_13_PATTERN = "^(97[89][0-9]{10})$"

# Weight of each digit in the sums that the check digits complete.
ISBN_10_WEIGHTS = [10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
ISBN_13_WEIGHTS = [1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1]
ISSN_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 1]
ORCID_WEIGHTS = [2**k for k in range(15, -1, -1)]


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    """Sum of the digits times their weights; X is ten. A list of one binds the digits, so they are worked out once."""

    def total(d: Column) -> Column:
        return sum(((F.instr(F.lit("0123456789X"), F.substring(d, place, 1)) - 1) * w for place, w in enumerate(weights, 1)), F.lit(0))

    return F.transform(F.array(digits), total)[0]


def _matched(value: Column, pattern: str) -> Column:
    """The first group of the pattern, null where the value does not match."""
    return F.nullif(F.regexp_extract(value, pattern, 1), F.lit(""))


def standard_doi(value: Column) -> Column:
    return F.lower(_matched(strip_ws(value), DOI_PATTERN))


def standard_isbn(value: Column) -> Column:
    """The 13 digits without separators; a ten-character ISBN gets the prefix 978 and a new check digit."""
    bare = F.regexp_replace(strip_ws(value), "[- ]", "")
    short, long = F.upper(_matched(bare, ISBN_10_PATTERN)), _matched(bare, ISBN_13_PATTERN)
    body = F.concat(F.lit("978"), F.substring(short, 1, 9))
    renewed = F.concat(body, F.pmod(-_weighted_sum(body, ISBN_13_WEIGHTS[:12]), F.lit(10)).cast("string"))
    return F.when(_weighted_sum(long, ISBN_13_WEIGHTS) % 10 == 0, long).when(_weighted_sum(short, ISBN_10_WEIGHTS) % 11 == 0, renewed)


def standard_issn(value: Column) -> Column:
    digits = F.replace(F.upper(_matched(strip_ws(value), ISSN_PATTERN)), F.lit("-"), F.lit(""))
    written = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 4))
    return F.when(_weighted_sum(digits, ISSN_WEIGHTS) % 11 == 0, written)


def standard_orcid(value: Column) -> Column:
    written = F.upper(_matched(strip_ws(value), ORCID_PATTERN))
    return F.when(_weighted_sum(F.replace(written, F.lit("-"), F.lit("")), ORCID_WEIGHTS) % 11 == 1, written)


def standard_form(kind: Column, value: Column) -> Column:
    """The standard form of a DOI, ISBN, ISSN or ORCID; null if it is malformed or its check digit is wrong."""
    forms = {"DOI": standard_doi, "ISBN": standard_isbn, "ISSN": standard_issn, "ORCID": standard_orcid}
    return F.coalesce(*[F.when(kind == k, form(value)) for k, form in forms.items()])


def identifier_entries(records: DataFrame) -> DataFrame:
    """Each DOI, ISBN and ISSN of an article and each ORCID of its persons, as written."""
    own = F.filter(F.coalesce("identifiedBy", F.array()), lambda e: e["@type"].isin(PUBLICATION_KINDS))
    persons = F.filter(F.coalesce("instanceOf.contribution", F.array()), lambda c: c["agent"]["@type"] == "Person")
    of_persons = F.flatten(F.transform(persons, lambda c: F.coalesce(c["agent"]["identifiedBy"], F.array())))
    entries = F.concat(own, F.filter(of_persons, lambda e: e["@type"] == "ORCID"))
    rows = records.select(*LINE_KEY, "id", F.explode(entries).alias("e"))
    return rows.select(*LINE_KEY, "id", F.col("e")["@type"].alias("kind"), F.col("e.value").alias("value")).where("value IS NOT NULL")


def with_standard_form(entries: DataFrame) -> DataFrame:
    return entries.withColumn("standard", standard_form(F.col("kind"), F.col("value")))


def identifier_forms(entries: DataFrame) -> DataFrame:
    """One row for each written value, with its standard form and how many entries and articles have it."""
    counts = entries.groupBy("kind", "value", "standard").agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("id").alias("articles"))
    return counts.select("kind", "value", "standard", "entries", "articles")


def unusable_identifiers(entries: DataFrame) -> DataFrame:
    """The lines that carry values without a standard form."""
    return entries.where("standard IS NULL").select(*LINE_KEY, "id", "kind", "value").distinct()
