"""Topic linking: candidate items for keyword labels, the best candidate,
stored reviewer decisions, the review queue and recording new answers.

Candidates come from an equi-join of normalised labels with the whole-word
prefixes of entity labels and aliases. Distinct labels are joined, never
subject rows, so popular keywords do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblio_spark.functions.fence import computed_once
from biblio_spark.functions.json_kinds import exactly_one_json_value, wrapped_parse
from biblio_spark.functions.text import strip_ws


def normalise_term(c: Column) -> Column:
    """Lower-cased with surrounding white space removed."""
    return strip_ws(F.lower(c))


def keyword_labels(subjects: DataFrame) -> DataFrame:
    """Distinct non-null labels of keyword subjects."""
    return subjects.where(~F.col("uka_scheme") & F.col("label").isNotNull()).select("label").distinct()


def entity_prefixes(entities: DataFrame) -> DataFrame:
    """One row per (qid, term prefix): whole-word prefixes of each entity's label and aliases."""
    terms = entities.select(
        "qid",
        F.explode(
            F.concat(
                F.array(F.struct(F.col("label").alias("term"), F.lit("label").alias("source"))),
                F.transform(F.coalesce("aliases", F.array()), lambda a: F.struct(a.alias("term"), F.lit("alias").alias("source"))),
            )
        ).alias("t"),
    )
    terms = terms.where(F.col("t.term").isNotNull()).select("qid", F.col("t.source").alias("source"), normalise_term(F.col("t.term")).alias("norm"))
    terms = terms.where(F.col("norm") != "")
    words = terms.select("qid", "source", "norm", F.split("norm", " ", -1).alias("words"))
    return words.select(
        "qid",
        "source",
        F.posexplode(
            F.transform(F.sequence(F.lit(1), F.size("words")), lambda k: F.array_join(F.slice("words", 1, k), " "))
        ).alias("k", "prefix"),
        F.size("words").alias("n_words"),
    ).select(
        "qid",
        "source",
        "prefix",
        F.when(F.col("k") + 1 == F.col("n_words"), F.lit("exact")).otherwise(F.lit("prefix")).alias("match_kind"),
    )


def _match_order(kind: Column, source: Column, qid: Column) -> Column:
    num = F.regexp_extract(qid, r"[0-9]+", 0).try_cast("decimal(38,0)")
    return F.struct(
        F.when(kind == "exact", 0).otherwise(1).alias("k"),
        F.when(source == "label", 0).otherwise(1).alias("s"),
        num.alias("n"),
        qid.alias("q"),
    )


def _label_matches(labels: DataFrame, entities: DataFrame) -> DataFrame:
    norm = labels.select("label", normalise_term(F.col("label")).alias("norm")).where(F.col("norm") != "")
    prefixes = entity_prefixes(entities)
    m = norm.join(prefixes, norm["norm"] == prefixes["prefix"])
    best = m.groupBy("label", "qid").agg(
        F.min(F.struct(
            F.when(F.col("match_kind") == "exact", 0).otherwise(1).alias("k"),
            F.when(F.col("source") == "label", 0).otherwise(1).alias("s"),
        )).alias("b")
    )
    return best.select(
        "label",
        "qid",
        F.when(F.col("b.k") == 0, "exact").otherwise("prefix").alias("match_kind"),
        F.when(F.col("b.s") == 0, "label").otherwise("alias").alias("match_source"),
    )


def labels_with_candidates(labels: DataFrame, entities: DataFrame) -> DataFrame:
    """The labels that match at least one entity term."""
    return _label_matches(labels, entities).select("label").distinct()


def topic_candidates(labels: DataFrame, entities: DataFrame) -> DataFrame:
    """Ranked candidate items per keyword label: exact before prefix, label before alias, then numeric qid."""
    best = _label_matches(labels, entities)
    order = _match_order(F.col("match_kind"), F.col("match_source"), F.col("qid"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(order)).cast("int"))
    info = entities.select("qid", F.col("label").alias("entity_label"), "description")
    return ranked.join(info, "qid", "left").select(
        "label", "rank", "qid", "match_kind", "match_source", "entity_label", "description"
    )


def best_topic(labels: DataFrame, entities: DataFrame) -> DataFrame:
    """The first-ranked candidate per label (NULL when there is none), by a partial min aggregation."""
    best = _label_matches(labels, entities)
    top = best.groupBy("label").agg(
        F.min(F.struct(_match_order(F.col("match_kind"), F.col("match_source"), F.col("qid")).alias("o"), F.col("qid"))).alias("t")
    ).select("label", F.col("t.qid").alias("best_qid"))
    info = entities.select(F.col("qid").alias("best_qid"), F.col("label").alias("entity_label"), "description")
    out = labels.join(top, "label", "left").join(info, "best_qid", "left")
    return out.select("label", "best_qid", "entity_label", "description")


def decision_verdicts(decisions: DataFrame, compat: bool = False) -> DataFrame:
    """Accepted when any stored row for the exact (label, qid) pair says true.

    With ``compat`` (legacy output) a stored pair is accepted when any row for
    its qid, under any label, says true.
    """
    if not compat:
        return decisions.groupBy("label", "qid").agg(F.bool_or("result").alias("accepted"))
    per_qid = decisions.groupBy("qid").agg(F.bool_or("result").alias("accepted"))
    return decisions.select("label", "qid").distinct().join(per_qid, "qid").select("label", "qid", "accepted")


def apply_decisions(best: DataFrame, verdicts: DataFrame) -> DataFrame:
    v = verdicts.select(F.col("label").alias("_vl"), F.col("qid").alias("_vq"), "accepted")
    joined = best.join(v, (best["label"] == v["_vl"]) & (best["best_qid"] == v["_vq"]), "left")
    matched = F.when(F.coalesce(F.col("accepted"), F.lit(False)), F.col("best_qid"))
    return joined.select(
        "label", "best_qid", matched.alias("matched_wikidata_qid"), matched.isNotNull().alias("manually_matched")
    )


def review_queue(best: DataFrame, decisions: DataFrame, label_counts: DataFrame) -> DataFrame:
    """(label, best candidate) pairs with no stored decision, with how many subjects carry the label.

    ``label_counts`` holds (label, subjects): the number of subject rows per label.
    """
    open_pairs = best.where(F.col("best_qid").isNotNull()).select(
        "label", F.col("best_qid").alias("qid"), "entity_label", "description"
    )
    open_pairs = open_pairs.join(decisions.select("label", "qid"), ["label", "qid"], "left_anti")
    out = open_pairs.join(label_counts.select("label", "subjects"), "label", "left")
    return out.select("label", "qid", "entity_label", "description", F.coalesce("subjects", F.lit(0)).cast("bigint").alias("subjects"))


def answer_verdict(answer: Column) -> Column:
    """True for '' or an answer starting with y/Y, false for one starting with n/N, else NULL (undecided)."""
    return (
        F.when(answer == F.lit(""), F.lit(True))
        .when(answer.startswith("y") | answer.startswith("Y"), F.lit(True))
        .when(answer.startswith("n") | answer.startswith("N"), F.lit(False))
    )


def record_decisions(decisions: DataFrame, answers: DataFrame) -> DataFrame:
    """New decisions from reviewers' answers: pairs not yet stored, first decisive answer (smallest seq) wins."""
    checked = answers.select(
        F.when(F.col("label").isNull() | F.col("qid").isNull(), F.raise_error(F.lit("answer without label or qid")))
        .otherwise(F.col("label"))
        .alias("label"),
        "qid",
        answer_verdict(F.col("answer")).alias("result"),
        "answered_at",
        "seq",
    )
    decisive = checked.where(F.col("label").isNotNull() & F.col("result").isNotNull())
    first = decisive.groupBy("label", "qid").agg(
        F.min_by(F.struct("result", "answered_at", "seq"), F.col("seq")).alias("a")
    )
    new = first.join(decisions.select("label", "qid"), ["label", "qid"], "left_anti")
    return new.select(
        "label", "qid", F.col("a.result").alias("result"), F.col("a.answered_at").alias("decided_at"), F.col("a.seq").alias("seq")
    )


SEARCH_HIT = "struct<id: string, label: string, description: string, aliases: array<string>>"


def _search_succeeded(w: Column, response: Column) -> Column:
    """True for a response that is one JSON value with ``success`` equal to 1 (``true`` counts as 1, text does not)."""
    success = F.try_variant_get(w, "$[0]['success']", "variant")
    return (
        exactly_one_json_value(w, response)
        & (F.schema_of_variant(success) != F.lit("STRING"))
        & F.coalesce(F.try_variant_get(w, "$[0]['success']", "double") == 1, F.lit(False))
    )


def first_hits(stored_lookups: DataFrame) -> DataFrame:
    """(label, best_qid, entity_label, description): the first hit of the latest good search response for each label.

    A good response succeeded and has a list of hits. Of several responses of one
    day the smallest text counts. An empty list has no hit, and neither older
    responses nor later hits stand in for it.
    """
    rows = stored_lookups.where(F.col("kind") == "search")
    parsed = computed_once(rows, ["key", "fetched_on", "response"], w=wrapped_parse(F.col("response")))
    hits = F.try_variant_get("w", "$[0]['search']", "array<variant>")
    good = parsed.where(_search_succeeded(F.col("w"), F.col("response")) & hits.isNotNull())
    hit = {name: F.try_variant_get("w", f"$[0]['search'][0]['{name}']", "string") for name in ("id", "label", "description")}
    order = F.struct((-F.unix_date("fetched_on")).alias("age"), "response")
    latest = good.groupBy("key").agg(F.min_by(F.struct(*[c.alias(name) for name, c in hit.items()]), order).alias("hit"))
    return latest.select(
        F.col("key").alias("label"), F.col("hit.id").alias("best_qid"), F.col("hit.label").alias("entity_label"), F.col("hit.description").alias("description")
    )


def search_hits(stored_lookups: DataFrame) -> DataFrame:
    """Ranked hits of stored search responses; a failed or invalid response is one rejected row."""
    rows = stored_lookups.where(F.col("kind") == "search").select("key", "fetched_on", "response").distinct()
    w = wrapped_parse(F.col("response"))
    ok = _search_succeeded(w, F.col("response"))
    staged = rows.select("key", "fetched_on", F.explode(F.array(F.struct(ok.alias("ok"), w.alias("w")))).alias("p"))
    hits = F.try_variant_get(F.col("p.w"), "$[0]['search']", f"array<{SEARCH_HIT}>")
    rejected = F.array(F.lit(None).cast(SEARCH_HIT))
    chosen = F.when(F.col("p.ok"), F.coalesce(hits, F.array())).otherwise(rejected)
    exploded = staged.select("key", "fetched_on", F.col("p.ok").alias("ok"), F.posexplode(chosen).alias("pos", "h"))
    return exploded.select(
        "key",
        "fetched_on",
        F.when(F.col("ok"), "ok").otherwise("rejected").alias("status"),
        F.when(F.col("ok"), F.col("pos") + 1).cast("int").alias("rank"),
        F.col("h.id").alias("qid"),
        F.col("h.label").alias("entity_label"),
        F.col("h.description").alias("description"),
        F.col("h.aliases").alias("aliases"),
    )
