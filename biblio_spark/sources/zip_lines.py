"""Reading JSON-lines members of ZIP archives with Spark's Python Data Source API.

A deflated member cannot be split, so each (archive, member) is one input
partition, streamed line by line and handed to Spark as Arrow batches. Only
a line feed ends a line (a carriage return stays in the value) and the final
line feed does not start a further line. Directory entries are skipped. The
archives' central directories are listed when the read is planned, and a
missing archive is an error then.

Parsing and everything after it happens in Spark, so the scan is usually
followed by a repartition that spreads the lines of large members.
"""

from __future__ import annotations

import glob
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Python workers may not have this package on their path: ship the code of
# this module with each task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "archive string, member string, line_no bigint, value string"
COUNTS_SCHEMA = "archive string, member string, lines bigint"
BATCH_ROWS = 512


def _archive_paths(spec: str) -> list[str]:
    """Archive files named by a comma-separated list of files, folders or globs."""
    paths: list[str] = []
    for part in [p.strip() for p in spec.split(",") if p.strip()]:
        if os.path.isdir(part):
            found = sorted(glob.glob(os.path.join(part, "*.zip")))
        elif any(ch in part for ch in "*?["):
            found = sorted(glob.glob(part))
        elif os.path.isfile(part):
            found = [part]
        else:
            raise FileNotFoundError(f"archive path does not exist: {part}")
        paths.extend(found)
    return paths


class MemberPartition(InputPartition):
    def __init__(self, path: str, member: str):
        super().__init__((path, member))
        self.path = path
        self.member = member


def _partitions(options: dict) -> list[MemberPartition]:
    import zipfile

    spec = options.get("paths") or options.get("path")
    if not spec:
        raise ValueError("the 'paths' option is required")
    parts = []
    for path in _archive_paths(spec):
        with zipfile.ZipFile(path) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    parts.append(MemberPartition(path, info.filename))
    return parts


def _lines(path: str, member: str, start: int, stop: int | None):
    """(line_no, text) of one member, numbered from 1; reading stops after ``stop``."""
    import zipfile

    with zipfile.ZipFile(path) as zf, zf.open(member) as f:
        for n, raw in enumerate(f, start=1):
            if stop is not None and n > stop:
                return
            if n < start:
                continue
            if raw.endswith(b"\n"):
                raw = raw[:-1]
            yield n, raw.decode("utf-8", errors="replace")


class _LinesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.start = int(self.options.get("start", 1))
        stop = self.options.get("stop")
        self.stop = int(stop) if stop is not None else None
        if self.stop is not None and self.start > self.stop:
            raise ValueError(f"start {self.start} is greater than stop {self.stop}")

    def partitions(self):
        return _partitions(self.options)

    def read(self, partition: MemberPartition):
        import pyarrow as pa

        archive = os.path.basename(partition.path)
        nums: list[int] = []
        values: list[str] = []

        def batch():
            n = len(nums)
            return pa.RecordBatch.from_arrays(
                [pa.array([archive] * n, pa.string()), pa.array([partition.member] * n, pa.string()),
                 pa.array(nums, pa.int64()), pa.array(values, pa.string())],
                names=["archive", "member", "line_no", "value"],
            )

        for n, text in _lines(partition.path, partition.member, self.start, self.stop):
            nums.append(n)
            values.append(text)
            if len(nums) >= BATCH_ROWS:
                yield batch()
                nums, values = [], []
        if nums:
            yield batch()


class _CountsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        return _partitions(self.options)

    def read(self, partition: MemberPartition):
        import zipfile

        newlines = 0
        last = b""
        with zipfile.ZipFile(partition.path) as zf, zf.open(partition.member) as f:
            while True:
                chunk = f.read(1 << 20)
                if not chunk:
                    break
                newlines += chunk.count(b"\n")
                last = chunk[-1:]
        lines = newlines + (1 if last not in (b"", b"\n") else 0)
        if lines:
            yield (os.path.basename(partition.path), partition.member, lines)


class ZipLinesDataSource(DataSource):
    """``spark.read.format("zip_lines").option("paths", ...)``: one row per line of every member."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema):
        return _LinesReader(self.options)


class ZipLineCountsDataSource(DataSource):
    """``spark.read.format("zip_line_counts")``: lines per member, counted without decoding."""

    @classmethod
    def name(cls) -> str:
        return "zip_line_counts"

    def schema(self) -> str:
        return COUNTS_SCHEMA

    def reader(self, schema):
        return _CountsReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ZipLinesDataSource)
    spark.dataSource.register(ZipLineCountsDataSource)


def scan_zip_lines(spark: SparkSession, paths: str | list[str], start: int = 1, stop: int | None = None) -> DataFrame:
    """Every line of every member of the archives, numbered from 1 within each member."""
    register(spark)
    spec = paths if isinstance(paths, str) else ",".join(paths)
    _archive_paths(spec)
    reader = spark.read.format("zip_lines").option("paths", spec).option("start", start)
    if stop is not None:
        reader = reader.option("stop", stop)
    return reader.load()


def count_zip_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines per (archive, member) without parsing; members without lines give no row."""
    register(spark)
    spec = paths if isinstance(paths, str) else ",".join(paths)
    _archive_paths(spec)
    return spark.read.format("zip_line_counts").option("paths", spec).load()
