"""Topic linking from stored searches and the enriched extraction, against plain loops over the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from biblio_spark.operators.topics import first_hits, record_decisions
from biblio_spark.plans import analysis, enrichment, extraction, linking
from biblio_spark.plans.enrichment import EnrichOptions
from tests import brute_force as B
from tests.conftest import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"

    def read(sql):
        return duckdb.sql(sql.replace("{", f"'{base}/").replace("}", ".parquet'")).fetchall()

    ok = B.ok_records(read("select archive, member, line_no, value from {dump_lines}"))
    best = {}
    for key, response, day in sorted(read("select key, response, fetched_on from {stored_lookups} where kind = 'search'"), key=lambda r: (-r[2].toordinal(), r[1])):
        found = B.load(response)
        if isinstance(found, dict) and found.get("success") == 1 and isinstance(found.get("search"), list):
            best.setdefault(key, found["search"][0] if found["search"] else {})
    decisions = read("select label, qid, result from {decisions}")
    return base, ok, best, {(label, qid) for label, qid, _ in decisions}, {(label, qid) for label, qid, result in decisions if result}


def test_topics_from_searches(spark, case, tmp_path):
    base, ok, best, decided, accepted = case
    expected, queue = [], Counter()
    for key, _, m in ok:
        for pos, s in enumerate(B.subject_list(m) or []):
            if s["uka_scheme"] or s["label"] is None:
                continue
            hit = best.get(s["label"], {})
            qid = hit.get("id")
            match = qid if (s["label"], qid) in accepted else None
            expected.append((*key, pos, s["label"], qid, hit.get("label"), hit.get("description"), match, match is not None))
            if qid is not None and (s["label"], qid) not in decided:
                queue[(s["label"], qid, hit.get("label"), hit.get("description"))] += 1
    assert Counter(rows(linking.link_topics_from_searches(spark, base, str(tmp_path)))) == Counter(expected)
    assert sorted(rows(spark.read.parquet(f"{tmp_path}/review_queue"))) == sorted((*pair, n) for pair, n in queue.items())
    assert any(r[-1] for r in expected) and queue


def test_only_the_latest_good_response_counts(spark):
    # Made-up responses: newer failed ones are passed over, an older full one never stands in for an empty one.
    responses = [
        ("a", '{"success": 1, "search": [{"id": "Q1", "label": "old"}]}', "2024-01-01"), ("a", '{"success": 1, "search": []}', "2024-01-02"),
        ("b", '{"success": 1, "search": [{"label": "no id"}, {"id": "Q3"}]}', "2024-01-02"), ("b", '{"success": 0}', "2024-01-03"),
        ("c", '{"success": 1, "search": [{"id": "Q5"}]}', "2024-01-02"), ("c", '{"success": 1, "search": [{"id": "Q4"}]}', "2024-01-02"),
        ("c", '{"success": 1, "search": {"id": "Q9"}}', "2024-01-04"), ("c", "<html>", "2024-01-05"), ("c", '{"success": "1", "search": []}', "2024-01-06"),
    ]
    table = spark.createDataFrame([("search", *r) for r in responses], "kind string, key string, response string, day string")
    found = first_hits(table.withColumn("fetched_on", F.to_date("day")))
    assert sorted(rows(found)) == [("a", None, None, None), ("b", None, "no id", None), ("c", "Q4", None, None)]


@pytest.mark.parametrize("answer", ["y", "maybe", None])
def test_answers_without_a_label_are_errors(spark, answer):
    answers = spark.createDataFrame([(1, None, "Q1", answer, None), (2, "a", "Q1", "y", None)], "seq long, label string, qid string, answer string, answered_at timestamp")
    stored = spark.createDataFrame([], "label string, qid string, result boolean, decided_at timestamp")
    with pytest.raises(Exception, match="answer without label or qid"):
        record_decisions(stored, answers).collect()


def test_enriched_articles(spark, case, tmp_path):
    base, ok, best, decided, accepted = case
    plain = {r[:3]: r for r in rows(extraction.extract_articles_flat(spark, base))}
    languages = {code: (qid, label) for code, qid, label in rows(linking.build_language_dimension(spark, base))}
    detected = {r[:3]: r[3] for r in rows(analysis.detect_abstract_language(spark, base))}
    at = extraction.ARTICLE_RESULT_COLUMNS.index("language_codes")

    def expected(options):
        for key, _, m in ok:
            row, codes = list(plain[key]), B.languages(m)
            if codes is not None and options.look_up_languages:
                found = [languages.get(c, (None, None)) for c in codes]
                labels = tuple(label or ("German" if c == "ger" else "Undetermined") for c, (_, label) in zip(codes, found, strict=True))
                row[at + 1 : at + 3] = tuple(qid for qid, _ in found), labels
            elif codes is not None:
                row[at + 1 : at + 3] = (None,) * len(codes), tuple(f"code: {c} has not been looked up" for c in codes)
            labels = tuple(s["label"] for s in B.subject_list(m) or []) or None
            hits = [(label, best.get(label, {}).get("id")) for label in labels or ()]
            qids = tuple(hit[1] if options.look_up_topics and hit in accepted else None for hit in hits) or None
            yield (*row[: at + 3], detected.get(key) if options.detect_language else None, labels, qids, *row[at + 3 :])

    for options in (EnrichOptions(), EnrichOptions(False, True, True), EnrichOptions(True, False, True), EnrichOptions(True, True, False)):
        got = enrichment.extract_enriched_articles(spark, base, str(tmp_path), options)
        assert got.columns == enrichment.ENRICHED_COLUMNS
        assert Counter(rows(got)) == Counter(expected(options)), options
    bad = duckdb.sql(f"select count(*) from '{base}/dump_lines.parquet'").fetchall()[0][0] - len(ok)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == bad and not spark.read.parquet(f"{tmp_path}/review_queue").isEmpty()


@pytest.mark.parametrize("most", [0, 10])
def test_few_topics_are_looked_up_inside_the_articles(spark, monkeypatch, most):
    monkeypatch.setattr(enrichment, "MAX_MAP_ENTRIES", most)
    key = "archive string, member string, line_no long"
    subject = "struct<label: string, matched_wikidata_qid: string, manually_matched: boolean>"
    lines = [("a", "m", 1, [("x", None, False), ("y", None, False), (None, None, False)]), ("a", "m", 2, [("y", None, False)]), ("a", "m", 3, None)]
    articles = spark.createDataFrame(lines, f"{key}, subjects array<{subject}>")
    keywords = spark.createDataFrame([("a", "m", 1, "x"), ("a", "m", 1, "y"), ("a", "m", 2, "y")], f"{key}, label string")
    found = enrichment.with_topics(articles, keywords, spark.createDataFrame([("x", "Q1")], "label string, qid string"))
    assert ("Join" in found._jdf.queryExecution().optimizedPlan().toString()) == (most == 0)
    expected = [[("x", "Q1", True), ("y", None, False), (None, None, False)], [("y", None, False)], None]
    assert [r.subjects and [tuple(s) for s in r.subjects] for r in found.orderBy("line_no").collect()] == expected
