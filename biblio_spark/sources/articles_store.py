"""Storing and reloading article tables and their child tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_AFFILIATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("language_code", T.StringType()),
        T.StructField("local_identifier", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("has_nested_affiliations", T.BooleanType()),
        T.StructField("linked_to_person", T.BooleanType()),
    ]
)
_CONTRIBUTOR = T.StructType(
    [
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("orcid", T.StringType()),
        T.StructField("local_identifier", T.StringType()),
        T.StructField("affiliations", T.ArrayType(_AFFILIATION)),
    ]
)
_SUBJECT = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("uka_code", T.IntegerType()),
        T.StructField("uka_code_level", T.IntegerType()),
        T.StructField("uka_label", T.StringType()),
        T.StructField("uka_scheme", T.BooleanType()),
        T.StructField("language_code", T.StringType()),
        T.StructField("language_qid", T.StringType()),
        T.StructField("language_label", T.StringType()),
        T.StructField("matched_wikidata_qid", T.StringType()),
        T.StructField("manually_matched", T.BooleanType()),
    ]
)
_S = T.StringType()
_L = T.LongType()
_AS = T.ArrayType(T.StringType())

# The stored full article table.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("archive", _S),
        T.StructField("member", _S),
        T.StructField("line_no", _L),
        T.StructField("id", _S),
        *[
            T.StructField(c, _S)
            for c in [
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
            ]
        ],
        T.StructField("titles", _AS),
        T.StructField("abstracts", _AS),
        T.StructField("language_codes", _AS),
        T.StructField("language_qids", _AS),
        T.StructField("language_labels", _AS),
        T.StructField("first_title", _S),
        T.StructField("first_abstract", _S),
        T.StructField("n_titles", _L),
        T.StructField("n_abstracts", _L),
        T.StructField("n_language_codes", _L),
        T.StructField("n_contributors", _L),
        T.StructField("contributors", T.ArrayType(_CONTRIBUTOR)),
        T.StructField("subjects", T.ArrayType(_SUBJECT)),
    ]
)

# The stored narrow article table.
MINIMAL_ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("archive", _S),
        T.StructField("member", _S),
        T.StructField("line_no", _L),
        T.StructField("id", _S),
        *[T.StructField(c, _S) for c in ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url"]],
        T.StructField("hdl", _S),
        T.StructField("libris_id", _S),
        T.StructField("unknown_local_identifier", _S),
        T.StructField("language_codes", _AS),
        T.StructField("language_labels", _AS),
        T.StructField("n_language_codes", _L),
    ]
)


def _shape(dt: T.DataType):
    """Names and types, ignoring nullability."""
    if isinstance(dt, T.StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types.

    A column that differs only in what may be null is taken as it is: the cast would rebuild every nested value.
    """
    have = {f.name: _shape(f.dataType) for f in df.schema.fields}
    return df.select(*[df[f.name] if have[f.name] == _shape(f.dataType) else df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, replace: str = "table") -> None:
    """Write Parquet; ``overwrite`` replaces an earlier table at the path, or with ``replace="partitions"`` only those written."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if replace == "partitions" else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_checked(spark: SparkSession, path: str, schema: T.StructType = ARTICLE_SCHEMA) -> DataFrame:
    """Reload a stored table after checking that its columns and types are exactly ``schema``'s."""
    df = spark.read.parquet(path)
    stored = [f for f in df.schema.fields if f.name not in ("range_start", "batch_id")]
    if _shape(T.StructType(stored)) != _shape(schema):
        raise ValueError(f"stored table at {path} does not have the article schema: {df.schema.simpleString()}")
    return df.select(*[f.name for f in schema.fields])
