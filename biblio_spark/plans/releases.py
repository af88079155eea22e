"""A stored article table that follows the releases of the dump.

A new release mostly repeats the last one. Lines are told apart by a digest of
their text: only new and changed ones are parsed, and the rows of the others are
taken over. The store is divided into buckets by archive member, and a bucket
without any change isn't touched at all.

Each refresh writes the changed buckets under a version of their own and then,
as its last step, one small file to ``releases`` that says which version of each
bucket holds. A refresh that is cut short leaves the store as it was, and readers
see one whole release. Replaced versions stay until the owner of the store
removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.operators.records import parse_lines, records_of_staged, rejected_lines, staged_lines
from biblio_spark.plans import inputs
from biblio_spark.plans.extraction import build_articles, stored_table
from biblio_spark.session import prepare
from biblio_spark.sources.articles_store import ARTICLE_SCHEMA, write_table
from biblio_spark.sources.tables import LINE_KEY

BUCKETS = 32

KEY = [ARTICLE_SCHEMA[c] for c in LINE_KEY]
SCHEMAS = {
    "articles": ARTICLE_SCHEMA,
    "quarantine": T.StructType([*KEY, T.StructField("status", T.StringType()), T.StructField("value", T.StringType())]),
    "lines": T.StructType([*KEY, T.StructField("digest", T.BinaryType()), T.StructField("id", T.StringType())]),
}
RELEASE = "release int, bucket int, buckets int, version string, digest string"


@dataclass(frozen=True)
class Release:
    """Which version of each bucket a release consists of, and a digest of the bucket's lines."""

    number: int
    versions: dict[int, str]
    digests: dict[int, str]


def _last_release(spark: SparkSession, store: str, buckets: int) -> Release:
    releases = stored_table(spark, f"{store}/releases")
    if releases is None:
        return Release(0, {}, {})
    last = releases.agg(F.max("release")).first()[0]
    rows = releases.where(F.col("release") == last).collect()  # one for each bucket
    if rows[0].buckets != buckets:
        raise ValueError(f"{store} is divided into {rows[0].buckets} buckets, not {buckets}")
    return Release(last, {r.bucket: r.version for r in rows if r.version}, {r.bucket: r.digest for r in rows if r.version})


def _rows(spark: SparkSession, store: str, name: str, versions: dict[int, str]) -> DataFrame:
    """The rows of a stored table in the given versions of its buckets; other partitions are not read."""
    schema = SCHEMAS[name]
    if not versions:
        return spark.createDataFrame([], schema)
    partitioned = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
    chosen = [(F.col("version") == v) & F.col("bucket").isin([b for b in versions if versions[b] == v]) for v in sorted(set(versions.values()))]
    return spark.read.schema(partitioned).parquet(f"{store}/{name}").where(reduce(or_, chosen)).select(*schema.names)


def read_release(spark: SparkSession, store: str, name: str = "articles", buckets: int = BUCKETS) -> DataFrame:
    """The store's ``articles``, ``quarantine`` or ``lines`` as of the last refresh."""
    return _rows(spark, store, name, _last_release(spark, store, buckets).versions)


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What happened to each record id between two releases, by the set of distinct lines that carry it.

    Both tables have ``id`` and ``digest``; rows without an id are left out.
    """
    sides = old.select("id", "digest", F.lit(1).alias("old"), F.lit(0).alias("new"))
    sides = sides.union(new.select("id", "digest", F.lit(0).alias("old"), F.lit(1).alias("new"))).where("id IS NOT NULL")
    versions = sides.groupBy("id", "digest").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    ids = versions.groupBy("id").agg(F.sum("old").alias("old_versions"), F.sum("new").alias("new_versions"), F.bool_and(F.col("old") == F.col("new")).alias("same"))
    change = F.when(F.col("old_versions") == 0, "added").when(F.col("new_versions") == 0, "removed").when(F.col("same"), "unchanged").otherwise("changed")
    return ids.select("id", change.alias("change"), "old_versions", "new_versions")


def _table_digest(*columns: str) -> Column:
    """A digest of all rows in any order, repeated ones included."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), total.cast("string"))


def refresh_articles(spark: SparkSession, lines: DataFrame, dimension: DataFrame, store: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the article table in ``store`` up to date with a whole release of dump lines, and report the changes by record id.

    Afterwards the stored table equals a full extraction of the release, and
    ``quarantine`` its unusable lines. The first release fills an empty store.
    ``dimension`` resolves languages; if it has changed, all lines count as changed.
    """
    prepare(spark)
    last = _last_release(spark, store, buckets)
    languages = dimension.agg(_table_digest(*dimension.columns)).first()[0]
    bucket = F.pmod(F.xxhash64("archive", "member"), F.lit(buckets)).cast("int")
    known = inputs.stored(spark, lines.select(*LINE_KEY, bucket.alias("bucket"), F.unhex(F.sha2("value", 256)).alias("digest")), "line-digests")
    found = known.groupBy("bucket").agg(_table_digest(*LINE_KEY, "digest").alias("digest")).collect()  # one row for each bucket
    digests = {r.bucket: f"{languages}/{r.digest}" for r in found}
    changed = [b for b in digests if digests[b] != last.digests.get(b)]
    version = uuid.uuid4().hex
    if changed:
        old = {b: v for b, v in last.versions.items() if b in changed and last.digests[b].startswith(f"{languages}/")}
        _write_buckets(spark, lines.withColumn("bucket", bucket).where(F.col("bucket").isin(changed)), known, dimension, store, old, version, bucket)
    versions = {b: version if b in changed else last.versions[b] for b in digests}
    if changed or versions != last.versions:
        rows = [(last.number + 1, b, buckets, versions.get(b), digests.get(b)) for b in range(buckets)]
        write_table(spark.createDataFrame(rows, RELEASE).coalesce(1), f"{store}/releases", "append")
    return release_changes(_rows(spark, store, "lines", last.versions), _rows(spark, store, "lines", versions))


def _write_buckets(
    spark: SparkSession, lines: DataFrame, known: DataFrame, dimension: DataFrame, store: str, old: dict[int, str], version: str, bucket: Column
) -> None:
    """Write new versions of the buckets that ``lines`` are in: rows of unchanged lines from ``old`` versions, the others extracted."""

    def texts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*LINE_KEY).agg(F.sort_array(F.collect_list("digest")).alias(name))  # several only if lines repeat a key

    before, now = texts(_rows(spark, store, "lines", old), "before"), texts(known, "now")
    unchanged = inputs.stored(spark, before.join(now, LINE_KEY).where("before = now").select(*LINE_KEY), "unchanged-lines")
    fresh = lines.join(unchanged, LINE_KEY, "left_anti").withColumn("digest", F.unhex(F.sha2("value", 256)))
    parsed = inputs.stored(spark, staged_lines(parse_lines(fresh, ("digest",)), keep=("digest",)), "parsed-lines")
    extracted = {
        "articles": build_articles(records_of_staged(parsed), dimension),
        "quarantine": rejected_lines(parsed),
        "lines": parsed.select(*LINE_KEY, "digest", F.col("_rec.master.`@id`").alias("id")),
    }
    for name, rows in extracted.items():
        kept = _rows(spark, store, name, old).join(unchanged, LINE_KEY, "left_semi")
        whole = kept.select(*SCHEMAS[name].names).union(rows.select(*SCHEMAS[name].names))
        placed = whole.withColumns({"version": F.lit(version), "bucket": bucket})
        write_table(placed.repartition("bucket", F.pmod("line_no", F.lit(64))), f"{store}/{name}", "append", ["version", "bucket"])
