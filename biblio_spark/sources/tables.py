"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblio_spark.session import prepare

LINE_COLUMNS = ["archive", "member", "line_no", "value"]
LINE_KEY = ["archive", "member", "line_no"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the settings the jobs need; projections later prune its columns."""
    prepare(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw dump lines: archive, member, line_no, value."""
    return read_table(spark, base_dir, "dump_lines").select(*LINE_COLUMNS)


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the scan yields fewer splits than that.

    Parsing is CPU-bound per line, so a small input read as a handful of
    splits would leave cores idle. A large input already has many more
    splits than cores and is left alone, so no shuffle is added at scale.
    """
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def spread_members(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread the lines of archive members evenly over ``partitions`` tasks.

    Archive members arrive one per task and one member may hold a large share
    of the dump, so lines are redistributed round-robin before parsing.
    """
    spark = lines.sparkSession
    return lines.repartition(partitions or spark.sparkContext.defaultParallelism)
