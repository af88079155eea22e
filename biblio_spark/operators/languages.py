"""Language dimension: code -> knowledge-base item (qid) -> English label.

The dimension is keyed by language code, so it is bounded by the number of
codes in the lookup table, never by the number of records. Codes inside
record arrays are resolved through a map built from the dimension by an
uncorrelated scalar subquery (Spark evaluates it once and ships the small
result to every task), after checking its size; beyond the limit the codes
are exploded, joined and regrouped instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.json_kinds import exactly_one_json_value, wrapped_parse

# Most map entries a lookup may ship to every task; larger dimensions are joined.
# Spark looks keys up in a map by scanning it, so the bound also caps the
# cost per lookup.
MAX_MAP_ENTRIES = 2048


def fallback_label(code: Column) -> Column:
    """Label for a code whose item or item label is unknown: 'German' for 'ger', else 'Undetermined'."""
    return F.when(code == F.lit("ger"), F.lit("German")).otherwise(F.lit("Undetermined"))


def language_ids(language_items: DataFrame) -> DataFrame:
    """code -> qid: the item with the smallest rank (ties to the smallest qid), null qids ignored."""
    items = language_items.where(F.col("qid").isNotNull())
    return items.groupBy("code").agg(F.min_by("qid", F.struct("rank", "qid")).alias("qid"))


def language_dimension(language_items: DataFrame, entities: DataFrame) -> DataFrame:
    """code, qid, item_label (the entity's stored label; null when unknown)."""
    ids = language_ids(language_items)
    labels = entities.select("qid", F.col("label").alias("item_label")).where(F.col("item_label").isNotNull())
    return ids.join(labels, "qid", "left").select("code", "qid", "item_label")


def resolve_codes(df: DataFrame, code_col: str, dim: DataFrame, qid_col: str, label_col: str) -> DataFrame:
    """Add qid and label columns for a flat code column; both null when the code is null."""
    d = dim.select(F.col("code").alias("_dim_code"), F.col("qid").alias("_dim_qid"), F.col("item_label").alias("_dim_label"))
    joined = df.join(d, df[code_col].eqNullSafe(d["_dim_code"]) & df[code_col].isNotNull(), "left")
    code = F.col(code_col)
    return joined.select(
        *df.columns,
        F.when(code.isNotNull(), F.col("_dim_qid")).alias(qid_col),
        F.when(code.isNotNull(), F.coalesce(F.col("_dim_label"), fallback_label(code))).alias(label_col),
    )


def dimension_map(dim: DataFrame) -> Column | None:
    """The dimension as a map code -> struct(qid, item_label), or None when it is too large to ship."""
    if dim.count() > MAX_MAP_ENTRIES:
        return None
    entries = dim.select(F.map_from_entries(F.collect_list(F.struct("code", F.struct("qid", "item_label")))).alias("m"))
    return entries.scalar()


def lookup_qid(dim_map: Column, code: Column) -> Column:
    return F.when(code.isNotNull(), F.try_element_at(dim_map, code)["qid"])


def lookup_label(dim_map: Column, code: Column) -> Column:
    return F.when(code.isNotNull(), F.coalesce(F.try_element_at(dim_map, code)["item_label"], fallback_label(code)))


def resolve_code_arrays(df: DataFrame, key: list[str], codes_col: str, dim: DataFrame) -> DataFrame:
    """Add ``language_qids`` and ``language_labels`` parallel to an array of codes."""
    m = dimension_map(dim)
    codes = F.col(codes_col)
    if m is not None:
        with_map = df.withColumn("_language_map", m)
        mc = F.col("_language_map")
        out = with_map.withColumn("language_qids", F.transform(codes, lambda c: lookup_qid(mc, c))).withColumn(
            "language_labels", F.transform(codes, lambda c: lookup_label(mc, c))
        )
        return out.drop("_language_map")
    exploded = df.select(*key, F.posexplode(codes).alias("_pos", "_code"))
    resolved = resolve_codes(exploded, "_code", dim, "_qid", "_label")
    grouped = resolved.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_qid", "_label"))).alias("_r")
    )
    out = df.join(grouped, key, "left")
    has = codes.isNotNull()
    return out.select(
        *df.columns,
        F.when(has, F.coalesce(F.col("_r._qid"), F.array())).alias("language_qids"),
        F.when(has, F.coalesce(F.col("_r._label"), F.array())).alias("language_labels"),
    )


def label_languages(resolved: DataFrame, entities: DataFrame) -> DataFrame:
    """English label per resolved code, falling back to 'German' for 'ger' and 'Undetermined' otherwise."""
    labels = entities.select("qid", F.col("label").alias("item_label")).where(F.col("item_label").isNotNull())
    joined = resolved.join(labels, "qid", "left")
    return joined.select("code", "qid", F.coalesce("item_label", fallback_label(F.col("code"))).alias("label"))


# Lookup responses ---------------------------------------------------------

ENTITY_URL_PREFIX = r"(?s)^.*/"


def _strict_json(text: Column) -> tuple[Column, Column]:
    w = wrapped_parse(text)
    return w, exactly_one_json_value(w, text)


def first_binding_qid(response: Column, variable: str = "item") -> Column:
    """First binding of ``variable`` in a stored query response, without the entity URL prefix."""
    w, ok = _strict_json(response)
    value = F.try_variant_get(w, f"$[0]['results']['bindings'][0]['{variable}']['value']", "string")
    return F.when(ok, F.regexp_replace(value, ENTITY_URL_PREFIX, ""))


def first_bindings(stored_lookups: DataFrame) -> DataFrame:
    rows = stored_lookups.where(F.col("kind") == "language_item").select("key", "response").distinct()
    return rows.select("key", "response", first_binding_qid(F.col("response")).alias("qid"))


def latest_responses(stored_lookups: DataFrame, kind: str) -> DataFrame:
    """Per key of one kind: the response with the latest fetched_on, ties to the smallest response text."""
    rows = stored_lookups.where(F.col("kind") == kind)
    order = F.struct((-F.unix_date("fetched_on")).alias("age"), F.col("response"))
    return rows.groupBy("key").agg(F.min_by("response", order).alias("response"))


def english_label(response: Column, qid: Column) -> Column:
    """entities.<qid>.labels.en.value of a stored entity response."""
    w, ok = _strict_json(response)
    entities = F.try_variant_get(w, "$[0]['entities']", "map<string, struct<labels: struct<en: struct<value: string>>>>")
    return F.when(ok, F.try_element_at(entities, qid)["labels"]["en"]["value"])


def build_language_dimension(stored_lookups: DataFrame) -> DataFrame:
    """code -> qid (first binding of the latest code lookup) -> English label (latest entity lookup)."""
    codes = latest_responses(stored_lookups, "language_item").select(
        F.col("key").alias("code"), first_binding_qid(F.col("response")).alias("qid")
    )
    labels = latest_responses(stored_lookups, "entity_label").select(
        F.col("key").alias("qid"), F.col("response").alias("label_response")
    )
    joined = codes.join(labels, "qid", "left")
    return joined.select("code", "qid", english_label(F.col("label_response"), F.col("qid")).alias("label"))


def stale_lookup_keys(
    needed: DataFrame, stored_lookups: DataFrame, as_of: str = "2026-07-01", max_age_days: int = 50
) -> DataFrame:
    """Needed (kind, key) pairs without a stored response fetched within ``max_age_days`` before ``as_of``."""
    day = F.to_date(F.lit(as_of))
    fresh = stored_lookups.where(F.col("fetched_on").between(F.date_sub(day, max_age_days), day)).select("kind", "key")
    return needed.join(fresh, ["kind", "key"], "left_anti")
