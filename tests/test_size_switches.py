"""Results that must not depend on a table's size, storage or the order of earlier jobs."""

from __future__ import annotations

import os
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from biblio_spark.operators import languages
from biblio_spark.operators.records import usable_records
from biblio_spark.operators.subjects import code_value
from biblio_spark.plans import extraction, streams, tables
from biblio_spark.sources import zip_lines
from tests.conftest import rows


@pytest.mark.parametrize("job", [extraction.extract_articles_flat, tables.subjects_table])
def test_language_lookup_by_join_equals_lookup_by_map(spark, odd, monkeypatch, job):
    by_map = rows(job(spark, odd))
    monkeypatch.setattr(languages, "MAX_MAP_ENTRIES", 0)
    assert sorted(map(repr, rows(job(spark, odd)))) == sorted(map(repr, by_map))


def test_ranges_of_another_size_are_refused(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    full = extraction.resume_extract_range(spark, base, str(tmp_path), size=60).count()
    with pytest.raises(ValueError, match="ranges of 60 lines"):
        extraction.resume_extract_range(spark, base, str(tmp_path), size=40)
    assert extraction.resume_extract_range(spark, base, str(tmp_path), size=60).count() == full


def test_code_before_a_line_feed_is_no_number(spark):
    codes = spark.createDataFrame([("10\n",), ("10",)], "c string")
    assert rows(codes.select(code_value(F.col("c")).alias("v"))) == [(None,), (10,)]


def test_stream_reads_a_table_folder_by_its_uri(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "dump_lines.parquet"))
    lines.repartition(3).write.parquet(f"{tmp_path}/dump_lines.parquet")
    counted = streams.stream_count_lines(spark, f"file://{tmp_path}", f"file://{tmp_path}/out")
    assert counted.count() == lines.select("archive", "member").distinct().count()


def test_archive_lines_come_in_small_batches(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("m", "line\n" * 2000)
    batches = list(zip_lines._LinesReader({}).read(zip_lines.MemberPartition(str(path), "m")))
    assert max(b.num_rows for b in batches) <= 512 and [n for b in batches for n in b["line_no"].to_pylist()] == list(range(1, 2001))
