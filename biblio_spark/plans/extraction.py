"""Extraction jobs: dump lines -> article table (+ quarantine), child tables, ranges.

The full job parses every line once. The parsed rows are kept on executor
disk (``DISK_ONLY``) just long enough to write both the article table and the
quarantine table, so the quarantine pass does not parse the dump again; lost
blocks are recomputed from the lineage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biblio_spark.operators.articles import (
    FULL_IDENTIFIERS,
    article_columns,
    articles_full,
    identifier_columns,
    languages_expr,
    size0,
)
from biblio_spark.operators.contributors import (
    affiliations_from_articles,
    contributors_from_articles,
    stored_contributor_list,
)
from biblio_spark.operators.languages import language_dimension, resolve_code_arrays
from biblio_spark.operators.records import (
    fail_on_reject,
    parse_lines,
    records_of_staged,
    rejected_lines,
    staged_lines,
    usable_records,
)
from biblio_spark.operators.subjects import subjects_from_articles, with_resolved_subjects
from biblio_spark.plans import inputs
from biblio_spark.schemas import MINIMAL_RECORD_TYPE, RECORD_TYPE
from biblio_spark.session import prepare, work_path
from biblio_spark.sources.articles_store import (
    ARTICLE_SCHEMA,
    MINIMAL_ARTICLE_SCHEMA,
    conform,
    read_checked,
    write_table,
)
from biblio_spark.sources.tables import LINE_KEY, spread_members
from biblio_spark.sources.zip_lines import scan_zip_lines

RANGE_SIZE = 1000
RANGES_PER_JOB = 64


@dataclass(frozen=True)
class ExtractOptions:
    """Parsing switches. The full article row needs contributors, titles and
    abstracts; with any of them off the narrow row is produced. With subjects
    off the subject list is NULL."""

    parse_contributors: bool = True
    parse_titles: bool = True
    parse_abstracts: bool = True
    parse_subjects: bool = True
    strict: bool = False
    # Legacy outputs where they differ from the evident purpose: NULL rows for
    # unparsable lines, lost single keywords, "None" in missing name parts.
    compat: bool = False

    @property
    def full(self) -> bool:
        return self.parse_contributors and self.parse_titles and self.parse_abstracts


def build_articles(
    records: DataFrame, dim: DataFrame, options: ExtractOptions = ExtractOptions(), more: Mapping[str, Column] = MappingProxyType({})
) -> DataFrame:
    """Typed records -> stored article rows (full or narrow schema).

    Full rows get the columns ``more`` at their end, computed from ``instanceOf``.
    """
    if not options.full:
        ids = identifier_columns(F.col("identifiedBy"))
        arts = records.select(
            *LINE_KEY,
            "id",
            *[ids[c].alias(c) for c in FULL_IDENTIFIERS],
            languages_expr(F.col("instanceOf.language")).alias("language_codes"),
        ).withColumn("n_language_codes", size0(F.col("language_codes")))
        arts = resolve_code_arrays(arts, LINE_KEY, "language_codes", dim)
        return conform(arts, MINIMAL_ARTICLE_SCHEMA)
    base = article_columns(records)
    extra = [c for c in base.columns if c not in LINE_KEY + ["id"]]
    with_subjects = with_resolved_subjects(base, dim, extra=extra, compat=options.compat)
    arts = with_subjects.withColumn(
        "contributors", stored_contributor_list(F.col("instanceOf.contribution"), options.compat)
    )
    if not options.parse_subjects:
        arts = arts.withColumn("subjects", F.lit(None).cast(ARTICLE_SCHEMA["subjects"].dataType))
    arts = resolve_code_arrays(arts, LINE_KEY, "language_codes", dim).withColumns(dict(more))
    return conform(arts, StructType([*ARTICLE_SCHEMA.fields, *[arts.schema[name] for name in more]]))


def empty_articles(lines: DataFrame, schema) -> DataFrame:
    """Article rows with every field NULL and every count 0, keyed like ``lines``."""
    cols = []
    for f in schema.fields:
        if f.name in LINE_KEY:
            cols.append(F.col(f.name))
        elif f.name.startswith("n_"):
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def extract_to(
    spark: SparkSession,
    lines: DataFrame,
    dim: DataFrame,
    articles_path: str,
    quarantine_path: str,
    options: ExtractOptions = ExtractOptions(),
    mode: str = "overwrite",
) -> None:
    """Parse lines once, write usable records as articles and the rest to the quarantine table."""
    parsed = parse_lines(lines)
    if options.strict:
        parsed = fail_on_reject(parsed)
    record_type = RECORD_TYPE if options.full else MINIMAL_RECORD_TYPE
    staged = staged_lines(parsed, record_type).persist(StorageLevel.DISK_ONLY)
    try:
        arts = build_articles(records_of_staged(staged), dim, options)
        if options.compat:
            schema = ARTICLE_SCHEMA if options.full else MINIMAL_ARTICLE_SCHEMA
            arts = arts.unionByName(empty_articles(staged.where(F.col("status") == "malformed_json"), schema))
        write_table(arts, articles_path, mode)
        write_table(rejected_lines(staged), quarantine_path, mode)
    finally:
        staged.unpersist()


def extract_articles(spark: SparkSession, base_dir: str, output_dir: str | None = None, options: ExtractOptions = ExtractOptions()) -> DataFrame:
    """Whole extraction: every usable line becomes an article row; others go to quarantine.

    Writes ``articles`` and ``quarantine`` under ``output_dir`` (a new folder
    under the checkpoint root when not given), replacing earlier tables, and
    returns the stored article table.
    """
    out = output_dir or work_path(spark, "extract")
    lines = inputs.lines(spark, base_dir)
    extract_to(spark, lines, inputs.language_dim(spark, base_dir), f"{out}/articles", f"{out}/quarantine", options)
    schema = ARTICLE_SCHEMA if options.full else MINIMAL_ARTICLE_SCHEMA
    return read_checked(spark, f"{out}/articles", schema)


def extract_archives(
    spark: SparkSession,
    archives: str | list[str],
    language_items: DataFrame,
    entities: DataFrame,
    output_dir: str,
    options: ExtractOptions = ExtractOptions(),
    start: int = 1,
    stop: int | None = None,
) -> DataFrame:
    """Extraction straight from ZIP archives of JSON lines.

    Members are read one per task (a deflated member cannot be split), lines
    start..stop are kept while reading, and the lines are spread over all
    cores before parsing, so one large member does not parse in one task.
    """
    prepare(spark)
    lines = spread_members(scan_zip_lines(spark, archives, start, stop))
    dim = language_dimension(language_items, entities)
    extract_to(spark, lines, dim, f"{output_dir}/articles", f"{output_dir}/quarantine", options)
    return read_checked(spark, f"{output_dir}/articles", ARTICLE_SCHEMA if options.full else MINIMAL_ARTICLE_SCHEMA)


ARTICLE_RESULT_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "id",
    "doi",
    "isbn",
    "isi",
    "issn",
    "patent_number",
    "pmid",
    "scopusid",
    "url",
    "hdl",
    "libris_id",
    "unknown_local_identifier",
    "titles",
    "abstracts",
    "language_codes",
    "language_qids",
    "language_labels",
    "first_title",
    "first_abstract",
    "n_titles",
    "n_abstracts",
    "n_language_codes",
    "n_contributors",
]


def extract_articles_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extraction job's article rows without the nested lists."""
    return extract_articles(spark, base_dir).select(*ARTICLE_RESULT_COLUMNS)


def extract_articles_minimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extraction with contributor, title and abstract parsing off: the narrow article row."""
    opts = ExtractOptions(parse_contributors=False, parse_titles=False, parse_abstracts=False)
    arts = extract_articles(spark, base_dir, options=opts)
    cols = ["archive", "member", "line_no", "id", "doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url"]
    cols += ["hdl", "libris_id", "unknown_local_identifier", "language_codes", "language_labels", "n_language_codes"]
    return arts.select(*cols)


def write_articles(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the article table at ``target``; writing again replaces it. Returns the stored rows."""
    out = target or f"{work_path(spark, 'articles')}/articles"
    arts = build_articles(inputs.records(spark, base_dir), inputs.language_dim(spark, base_dir))
    write_table(arts, out, "overwrite")
    stored = read_checked(spark, out)
    return stored.select(
        "archive", "member", "line_no", "id", "doi", "first_title", F.col("n_contributors").cast("bigint")
    )


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored article table, failing when its schema is not the article schema."""
    return read_checked(spark, path)


def read_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the articles of ``base_dir`` and reload them with the schema check."""
    out = f"{work_path(spark, 'articles')}/articles"
    arts = build_articles(inputs.records(spark, base_dir), inputs.language_dim(spark, base_dir))
    write_table(arts, out)
    stored = read_articles(spark, out)
    return stored.select(
        "archive",
        "member",
        "line_no",
        "id",
        "n_contributors",
        F.coalesce(F.size("subjects"), F.lit(0)).cast("bigint").alias("n_subjects"),
    )


def write_child_tables_from(spark: SparkSession, articles_path: str, out_dir: str) -> dict[str, str]:
    """Derive the subjects, contributors and affiliations tables from a stored article table."""
    arts = read_checked(spark, articles_path)
    paths = {
        "subjects": f"{out_dir}/subjects",
        "contributors": f"{out_dir}/contributors",
        "affiliations": f"{out_dir}/affiliations",
    }
    write_table(subjects_from_articles(arts), paths["subjects"])
    write_table(contributors_from_articles(arts), paths["contributors"])
    write_table(affiliations_from_articles(arts), paths["affiliations"])
    return paths


def _child_counts(spark: SparkSession, paths: dict[str, str], count_name: str, by_id: bool) -> DataFrame:
    parts = []
    for name in ["subjects", "contributors", "affiliations"]:
        t = spark.read.parquet(paths[name])
        distinct = F.count_distinct("id") if by_id else F.count_distinct(*LINE_KEY)
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"), distinct.alias(count_name)).select(F.lit(name).alias("table"), "rows", count_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_child_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store articles, then the three child tables derived from the stored copy; rows and ids per table."""
    root = work_path(spark, "children")
    arts = build_articles(inputs.records(spark, base_dir), inputs.language_dim(spark, base_dir))
    write_table(arts, f"{root}/articles")
    paths = write_child_tables_from(spark, f"{root}/articles", root)
    return _child_counts(spark, paths, "ids", by_id=True)


def export_child_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run extraction, reload the stored article table (schema checked) and write its child tables."""
    root = work_path(spark, "export")
    extract_articles(spark, base_dir, output_dir=root)
    paths = write_child_tables_from(spark, f"{root}/articles", root)
    return _child_counts(spark, paths, "articles", by_id=False)


def line_ranges(lines: DataFrame, size: int = RANGE_SIZE) -> list[tuple[int, int]]:
    """Consecutive ranges [1, size], [size+1, 2*size], ... covering the longest member."""
    top = lines.agg(F.max("line_no")).first()[0]
    if top is None:
        return []
    return [(s, s + size - 1) for s in range(1, int(top) + 1, size)]


def resume_extract_range(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, size: int = RANGE_SIZE, ranges_per_job: int = RANGES_PER_JOB
) -> DataFrame:
    """Extract the dump range by range into one output, resuming after the last completed range.

    The lines are first copied once into a table partitioned by range, so a job
    reads only its own ranges instead of scanning the whole dump. One job extracts
    up to ``ranges_per_job`` consecutive ranges. Each is written to its own
    ``range_start`` partition of the output (a rerun replaces that partition, so
    rows are never added twice), and then all are recorded in one commit to the
    ``ranges_done`` table; a restart skips recorded ranges.
    """
    out = output_dir or work_path(spark, "ranges")
    lines = inputs.lines(spark, base_dir)
    dim = inputs.language_dim(spark, base_dir)
    staged = f"{out}/lines_by_range"
    done = _done_ranges(spark, f"{out}/ranges_done")
    earlier = stored_table(spark, f"{out}/lines_staged")
    if earlier is not None:
        stored_size = earlier.first()["range_size"]
        if stored_size != size:
            raise ValueError(f"{out} holds ranges of {stored_size} lines; restart with that size or choose another folder")
    else:
        stage_by_range(lines, size, staged)
        write_table(spark.createDataFrame([(size,)], "range_size bigint"), f"{out}/lines_staged")
    ranged = spark.read.parquet(staged)
    missing = [r for r in line_ranges(ranged, size) if r not in done]
    for at in range(0, len(missing), ranges_per_job):
        job = missing[at : at + ranges_per_job]
        _extract_ranges(spark, ranged.where(F.col("range_start").isin([start for start, _ in job])), dim, out, size)
        write_table(spark.createDataFrame(job, "start bigint, stop bigint").coalesce(1), f"{out}/ranges_done", "append")
    arts = read_checked(spark, f"{out}/articles")
    return arts.select(
        "archive", "member", "line_no", "id", "doi", "first_title", "n_titles", "n_abstracts", "n_language_codes", "n_contributors"
    )


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _done_ranges(spark: SparkSession, path: str) -> set[tuple[int, int]]:
    done = stored_table(spark, path)
    return set() if done is None else {(r.start, r.stop) for r in done.collect()}


def _range_start(size: int) -> Column:
    """The first line of the ``size``-line range that a line is in."""
    return (F.floor((F.col("line_no") - 1) / size) * size + 1).cast("bigint")


def _extract_ranges(spark: SparkSession, part: DataFrame, dim: DataFrame, out: str, size: int) -> None:
    staged = staged_lines(parse_lines(part)).persist(StorageLevel.DISK_ONLY)
    try:
        arts = build_articles(records_of_staged(staged), dim).withColumn("range_start", _range_start(size))
        write_table(arts, f"{out}/articles", "overwrite", ["range_start"], replace="partitions")
        rej = rejected_lines(staged).withColumn("range_start", _range_start(size))
        write_table(rej, f"{out}/quarantine", "overwrite", ["range_start"], replace="partitions")
    finally:
        staged.unpersist()


# Most batch scans one union is built from; more ranges are grouped into
# consecutive runs so the plan stays small (the rows are the same).
MAX_BATCHES = 64


def stage_by_range(lines: DataFrame, size: int, path: str) -> DataFrame:
    """Copy rows once into a table partitioned by ``range_start`` (the first line of
    their ``size``-line range), so a range is later read through partition pruning."""
    write_table(lines.withColumn("range_start", _range_start(size)), path, "overwrite", ["range_start"])
    return lines.sparkSession.read.parquet(path)


def union_by_name(batches: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; a column missing from a batch is NULL there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def union_batches(spark: SparkSession, base_dir: str, size: int = RANGE_SIZE) -> DataFrame:
    """UNION ALL by column name of full article batches made from consecutive line ranges.

    The articles are extracted once and stored by range, so each batch reads only
    its own partitions and no line is parsed twice however many batches there are.
    """
    articles = articles_full(usable_records(inputs.lines(spark, base_dir)))
    staged = stage_by_range(articles, size, f"{work_path(spark, 'batches')}/articles_by_range")
    ranges = line_ranges(staged, size)
    cols = ["archive", "member", "line_no", "id", "doi", "first_title", "n_titles", "n_contributors"]
    if not ranges:
        return staged.select(*cols)
    per_batch = max(1, -(-len(ranges) // MAX_BATCHES))
    grouped = [(ranges[i][0], ranges[min(i + per_batch, len(ranges)) - 1][1]) for i in range(0, len(ranges), per_batch)]
    batches = []
    for i, (start, stop) in enumerate(grouped):
        b = staged.where(F.col("range_start").between(start, stop)).drop("range_start")
        batches.append(b.select(*(b.columns if i % 2 == 0 else list(reversed(b.columns)))))
    return union_by_name(batches).select(*cols)
