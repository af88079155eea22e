"""Streaming jobs. Each keeps its progress in a checkpoint folder so that a
restart neither loses nor repeats input.

* Extraction: every micro-batch of dump lines goes through the batch
  extraction and is written to its own ``batch_id=N`` folder; a batch that is
  run again after a failure replaces its folder, so rows are written once.
* Line counts: a streaming aggregation whose per-member counts live in the
  state store.
* Decisions: the first decisive answer per (label, qid) (smallest seq, so a
  late answer with a smaller seq still wins) is kept as streaming state beside
  the stored decisions.

Counts and decisions are written as a log: a batch adds the rows that it changed
in a ``batch_id=N`` folder and touches no other, and readers take the last row of
each key (``latest_rows``). So the work of a batch follows its own size, and the
table can be read at any time, also after a batch that was cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biblio_spark.operators.topics import answer_verdict, decision_verdicts
from biblio_spark.plans.extraction import extract_to
from biblio_spark.sources.articles_store import write_table

LINES_SCHEMA = "archive string, member string, line_no bigint, value string"
ANSWERS_SCHEMA = "seq bigint, label string, qid string, answer string, answered_at timestamp, reviewer string"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def extract_stream(
    spark: SparkSession,
    lines: DataFrame,
    dim: DataFrame,
    output_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the article and quarantine tables under ``output_dir`` up to date from a stream of lines."""
    def batch(df: DataFrame, batch_id: int) -> None:
        extract_to(
            spark,
            df,
            dim,
            f"{output_dir}/articles/batch_id={batch_id}",
            f"{output_dir}/quarantine/batch_id={batch_id}",
        )

    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The last row of each key in a table written batch by batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in [*key, "batch_id"]]
    return log.groupBy(*key).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def line_count_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running line counts per (archive, member), kept as streaming state."""
    counts = lines.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("lines"))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_table(df.select("archive", "member", F.col("lines").cast("bigint")), f"{output}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def decision_stream(
    answers: DataFrame, decisions: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Fold a stream of reviewer answers into the stored decisions; the first decisive answer per pair wins.

    The stored decisions are the log's first entry (batch -1) and are never changed.
    """
    checked = answers.select(
        F.when(F.col("label").isNull() | F.col("qid").isNull(), F.raise_error(F.lit("answer without label or qid")))
        .otherwise(F.col("label"))
        .alias("label"),
        "qid",
        "seq",
        answer_verdict(F.col("answer")).alias("result"),
    ).where(F.col("label").isNotNull() & F.col("result").isNotNull())
    first = checked.groupBy("label", "qid").agg(F.min(F.struct("seq", "result")).alias("first"))
    stored = decision_verdicts(decisions).select("label", "qid", F.col("accepted").alias("result"))

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.select("label", "qid", F.col("first.result").alias("result")).join(
            stored.select("label", "qid"), ["label", "qid"], "left_anti"
        )
        write_table(new, f"{output}/batch_id={batch_id}")

    write_table(stored, f"{output}/batch_id=-1")
    writer = first.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    _run(query)
