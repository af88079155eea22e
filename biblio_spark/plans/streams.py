"""Streaming jobs over the stored tables, read as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblio_spark.plans import inputs
from biblio_spark.session import prepare, work_path
from biblio_spark.sources.articles_store import read_checked
from biblio_spark.sources.tables import read_table
from biblio_spark.streaming import jobs

RESULT_COLUMNS = [
    "archive", "member", "line_no", "id", "doi", "first_title", "n_titles", "n_abstracts", "n_language_codes", "n_contributors",
]


# Files per micro-batch: enough to amortise the fixed cost of each batch's jobs.
FILES_PER_TRIGGER = 64


def _stream(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    prepare(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def stream_extract_articles(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or work_path(spark, "stream-extract")
    lines = _stream(spark, base_dir, "dump_lines", jobs.LINES_SCHEMA)
    dim = inputs.stored(spark, inputs.language_dim(spark, base_dir), "language-dimension")
    q = jobs.extract_stream(spark, lines, dim, out, f"{out}/_checkpoint")
    jobs.run_to_end(q)
    return read_checked(spark, f"{out}/articles").select(*RESULT_COLUMNS)


def stream_count_lines(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or work_path(spark, "stream-count")
    lines = _stream(spark, base_dir, "dump_lines", jobs.LINES_SCHEMA)
    jobs.run_to_end(jobs.line_count_stream(lines, f"{out}/line_counts", f"{out}/_checkpoint"))
    return jobs.latest_rows(spark, f"{out}/line_counts", ["archive", "member"])


def stream_review_decisions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or work_path(spark, "stream-decisions")
    answers = _stream(spark, base_dir, "review_answers", jobs.ANSWERS_SCHEMA)
    decisions = read_table(spark, base_dir, "decisions")
    jobs.run_to_end(jobs.decision_stream(answers, decisions, f"{out}/decisions", f"{out}/_checkpoint"))
    return jobs.latest_rows(spark, f"{out}/decisions", ["label", "qid"])
