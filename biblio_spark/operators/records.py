"""Line-level operators: parsing, status, quarantine, line ranges and line counts.

Every line is parsed exactly once into a VARIANT wrapper (see
``functions.json_kinds``). Results derived from that parse sit behind a
one-element ``explode`` so that the optimizer cannot push a filter on the
status below the parse and evaluate the parse twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.fence import computed_once
from biblio_spark.functions.json_kinds import (
    array_size_at,
    exactly_one_json_value,
    is_object_at,
    kind_ok,
    may_have_null_elements,
    present_at,
    string_at,
    surely_ok,
    wrapped_parse,
)
from biblio_spark.schemas import MASTER_SPEC, RECORD_TYPE
from biblio_spark.sources.tables import LINE_KEY

ROOT = "$[0]"
MASTER = f"{ROOT}['master']"


def _status(w: Column, value: Column, null_elements: Column) -> Column:
    doubtful = ~surely_ok(w, MASTER, MASTER_SPEC, null_elements)
    return (
        F.when(~exactly_one_json_value(w, value), F.lit("malformed_json"))
        .when(doubtful & (~is_object_at(w, ROOT) | ~kind_ok(w, MASTER, MASTER_SPEC, null_elements)), F.lit("schema_mismatch"))
        .when(~present_at(w, MASTER), F.lit("missing_master"))
        .when(~present_at(w, f"{MASTER}['@id']"), F.lit("missing_id"))
        .otherwise(F.lit("ok"))
    )


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key, the columns ``keep``, value, the parsed wrapper ``_w`` and the line ``status``."""
    value = F.col("value")
    parsed = computed_once(lines, [*LINE_KEY, *keep, "value"], _w=wrapped_parse(value), _null_elements=may_have_null_elements(value))
    return computed_once(parsed, [*LINE_KEY, *keep, "value", "_w"], status=_status(F.col("_w"), F.col("value"), F.col("_null_elements")))


def quarantine_records(lines: DataFrame) -> DataFrame:
    """One row per line with its status: the first of malformed_json,
    schema_mismatch, missing_master, missing_id, else ok."""
    return parse_lines(lines).select(*LINE_KEY, "status")


def status_counts(parsed: DataFrame) -> DataFrame:
    """Lines per (archive, member, status): where broken lines come from and how many."""
    return parsed.groupBy("archive", "member", "status").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not usable, with their status and raw value, for the quarantine table."""
    return parsed.where(F.col("status") != "ok").select(*LINE_KEY, "status", "value")


def fail_on_reject(parsed: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first rejected line it meets, with no extra pass."""
    message = F.concat(
        F.lit("rejected line "), F.col("archive"), F.lit("/"), F.col("member"), F.lit(":"),
        F.col("line_no").cast("string"), F.lit(": "), F.col("status"),
    )
    status = F.when(F.col("status") != "ok", F.raise_error(message)).otherwise(F.col("status"))
    return parsed.withColumn("status", status)


def parse_records(lines: DataFrame) -> DataFrame:
    """Per line: whether it is exactly one JSON value, and a few structural facts
    read from it when it is a JSON object."""
    p = parse_lines(lines)
    w = F.col("_w")
    is_json = exactly_one_json_value(w, F.col("value"))
    is_obj = is_json & is_object_at(w, ROOT)
    inst = f"{MASTER}['instanceOf']"
    return p.select(
        *LINE_KEY,
        is_json.alias("is_json"),
        F.when(is_obj, string_at(w, f"{MASTER}['@id']")).alias("id"),
        F.coalesce(is_obj & is_object_at(w, inst), F.lit(False)).alias("has_instance_of"),
        F.when(is_obj, array_size_at(w, f"{MASTER}['identifiedBy']")).alias("n_identified_by"),
        F.when(is_obj, array_size_at(w, f"{inst}['hasTitle']")).alias("n_titles_raw"),
        F.when(is_obj, array_size_at(w, f"{inst}['contribution']")).alias("n_contributions"),
    )


def typed_records(parsed: DataFrame, record_type: str = RECORD_TYPE) -> DataFrame:
    """Usable (status ok) lines as typed records: key, id, identifiedBy, instanceOf."""
    ok = parsed.where(F.col("status") == "ok")
    typed = computed_once(ok, LINE_KEY, _rec=F.try_variant_get(F.col("_w"), ROOT, record_type))
    cols = [F.col("_rec.master.`@id`").alias("id"), F.col("_rec.master.identifiedBy").alias("identifiedBy")]
    cols.append(F.col("_rec.master.instanceOf").alias("instanceOf"))
    return typed.select(*LINE_KEY, *cols)


def staged_lines(parsed: DataFrame, record_type: str = RECORD_TYPE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key, the columns ``keep``, status, the raw value of rejected lines and the typed record ``_rec`` of usable ones.

    This is everything the extraction writes, so it is the form worth keeping
    on disk between the article and the quarantine writes.
    """
    ok = F.col("status") == "ok"
    return computed_once(
        parsed,
        [*LINE_KEY, *keep, "status"],
        value=F.when(~ok, F.col("value")),
        _rec=F.when(ok, F.try_variant_get(F.col("_w"), ROOT, record_type)),
    )


def records_of_staged(staged: DataFrame) -> DataFrame:
    """Typed records (key, id, identifiedBy, instanceOf) of the usable staged lines."""
    ok = staged.where(F.col("status") == "ok")
    return ok.select(
        *LINE_KEY,
        F.col("_rec.master.`@id`").alias("id"),
        F.col("_rec.master.identifiedBy").alias("identifiedBy"),
        F.col("_rec.master.instanceOf").alias("instanceOf"),
    )


def usable_records(lines: DataFrame, record_type: str = RECORD_TYPE) -> DataFrame:
    """Shortcut: parse lines and keep the usable ones as typed records."""
    return typed_records(parse_lines(lines), record_type)


def line_range(lines: DataFrame, start: int = 1, stop: int = 1000) -> DataFrame:
    """Lines ``start <= line_no <= stop`` of every member; values are not parsed."""
    if start is None or stop is None or int(start) != start or int(stop) != stop:
        raise ValueError("start and stop must be whole numbers")
    if start > stop:
        raise ValueError(f"start {start} is greater than stop {stop}")
    return lines.where(F.col("line_no").between(int(start), int(stop)))


def count_lines(lines: DataFrame) -> DataFrame:
    """Number of lines per (archive, member); nothing is parsed, so every line counts."""
    return lines.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("lines"))
