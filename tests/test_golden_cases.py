"""Hand-traced cases on tiny made-up records (all names, ids and texts are invented for the tests)."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from biblio_spark.operators import articles as A
from biblio_spark.operators import contributors as C
from biblio_spark.operators import languages as L
from biblio_spark.operators import records as R
from biblio_spark.operators import subjects as S
from biblio_spark.operators import topics as T
from biblio_spark.sources.zip_lines import count_zip_lines, scan_zip_lines
from tests.conftest import rows

G1 = {"master": {"@id": "g1",
      "identifiedBy": [{"@type": "DOI", "value": "10.1/old"}, {"@type": "DOI", "value": "10.1/new"},
                       {"@type": "pmid", "value": "7"}, {"value": "untyped"}, {"@type": "Hdl", "value": "20/5"}],
      "instanceOf": {"hasTitle": [{"mainTitle": " \t "}, {"subtitle": "x"}, {"mainTitle": " Lake ice "}],
                     "summary": [{}, {"label": ""}, {"label": "Ice forms late."}],
                     "language": [{"code": "eng"}, {}, {"code": "eng"}]}}}
G2 = {"master": {"@id": "g2", "instanceOf": {"contribution": [
    {"agent": {"@type": "Person", "givenName": "Kim", "familyName": "Berg", "identifiedBy": [{"@type": "ORCID", "value": "0000-1"}]},
     "hasAffiliation": [
         {"@type": " Organization ", "name": "Outer", "language": {"code": "swe"},
          "hasAffiliation": [{"@type": "Organization", "name": "Inner",
                              "hasAffiliation": [{"@type": "Organization", "name": "Too deep"}]}]},
         {"@type": "Place", "name": "Ignored", "hasAffiliation": []}]},
    {"agent": {"@type": "Organization", "name": "", "identifiedBy": [{"@type": "URI", "value": "example.org"}]}},
    {}]}}}
G3 = {"master": {"@id": "g3", "instanceOf": {"subject": [
    {"inScheme": {"code": "uka.se"}, "code": "105", "prefLabel": "Earth; water", "language": {"code": "eng"}},
    {"inScheme": {"code": "uka.se"}, "code": "1", "prefLabel": "Natur", "language": {"code": "swe"}},
    {"inScheme": {"code": "uka.se"}, "code": "1050", "prefLabel": "Odd"},
    {"prefLabel": "is; snö; is", "language": {"code": "swe"}},
    {"inScheme": {"code": "other"}, "code": "9", "prefLabel": "ice;snow"},
    {}]}}}


def lines_df(spark, values):
    return spark.createDataFrame([("a.zip", "m.jsonl", i + 1, v) for i, v in enumerate(values)], "archive string, member string, line_no bigint, value string")


def one(spark, rec):
    return R.usable_records(lines_df(spark, [json.dumps(rec)]))


def test_g1_identifiers_titles_abstracts_languages(spark):
    r = A.article_columns(one(spark, G1)).first()
    assert (r.doi, r.pmid, r.hdl) == ("10.1/new", None, "20/5")
    assert r.titles == [" Lake ice "] and r.first_title == " Lake ice "
    assert r.abstracts == ["", "Ice forms late."] and r.first_abstract == ""
    assert r.language_codes == ["eng", "eng"]
    assert r.n_contributors == 0


def test_g2_contributors_and_affiliations(spark):
    recs = one(spark, G2)
    names = [r.full_name for r in C.contributor_full_names(recs).orderBy("contributor_pos").collect()]
    assert names == ["Kim Berg", None, None]
    ct = C.contributors_table(recs).orderBy("contributor_pos").collect()
    assert ct[0].orcid == "0000-1" and ct[2].affiliation_names is None
    got = rows(C.affiliations_table(recs).orderBy("contributor_pos", "affiliation_pos"),
               ["contributor_pos", "affiliation_pos", "name", "language_code", "has_nested_affiliations", "linked_to_person", "url"])
    assert got == [
        (0, 0, "Inner", "und", True, False, None),
        (0, 1, "Outer", "swe", True, False, None),
        (0, 2, None, "und", True, False, None),
        (1, 0, None, "und", False, True, "example.org"),
    ]


def test_g3_subjects_and_filters(spark):
    items = spark.createDataFrame([("eng", "Q1860", 1)], "code string, qid string, rank int")
    ents = spark.createDataFrame([("Q1860", "English", None, None)], "qid string, label string, description string, aliases array<string>")
    sub = S.subjects_table(one(spark, G3), L.language_dimension(items, ents))
    got = rows(sub.orderBy("subject_pos"), ["subject_pos", "label", "uka_code", "uka_code_level", "uka_label", "uka_scheme", "language_code"])
    assert got == [
        (0, None, 105, 3, "Earth; water", True, "eng"),
        (1, None, 1, 1, "Natur", True, "swe"),
        (2, None, 1050, None, "Odd", True, None),
        (3, "is", None, None, None, False, "swe"),
        (4, "snö", None, None, None, False, "swe"),
        (5, "ice;snow", None, None, None, False, "und"),
        (6, None, None, None, None, False, None),
    ]

    def pos(df):
        return sorted(r.subject_pos for r in df.collect())

    assert pos(S.subjects_non_swedish(sub)) == [0, 2, 5, 6]
    assert pos(S.keywords_non_swedish(sub)) == [5, 6]
    assert pos(S.coded_non_swedish(sub)) == [0, 2]
    assert pos(S.coded_non_swedish_at_level(sub, 3)) == [0]
    assert pos(S.coded_subjects(sub)) == [0, 1, 2]
    assert pos(S.coded_subjects_at_level(sub, 1)) == [1]
    with pytest.raises(ValueError):
        S.coded_subjects_at_level(sub, 2)
    with pytest.raises(ValueError):
        S.coded_non_swedish_at_level(sub, None)


def test_g4_statuses(spark):
    # Deliberately broken lines, made up for the test.
    cases = [
        ("{bad", "malformed_json"), ("", "malformed_json"), ("   ", "malformed_json"), ("﻿{}", "malformed_json"),
        ("{'master': {}}", "malformed_json"), ('{"master":{"@id":"x"}} tail', "malformed_json"), ('{"a":1}]', "malformed_json"),
        ("[]", "schema_mismatch"), ("null", "schema_mismatch"),
        ('{"master":{"@id":"a","identifiedBy":{"@type":"DOI"}}}', "schema_mismatch"),
        ('{"master":{"@id":{"x":1}}}', "schema_mismatch"),
        ('{"master":{"@id":"a","instanceOf":{"contribution":[{"agent":[]}]}}}', "schema_mismatch"),
        ("{}", "missing_master"), ('{"master":null}', "missing_master"), ('{"master":{}}', "missing_id"),
        ('{"master":{"@id":null}}', "missing_id"), ('{"master":{"@id":"b"}}', "ok"),
        ('{"master":{"@id":"c","instanceOf":{"hasTitle":[{"mainTitle":"T"}]}}}', "ok"),
        ('{"master":{"@id":7,"meta":{"x":[1]}}}', "ok"), (' {"master":{"@id":"d"}}\r', "ok"),
    ]
    got = rows(R.quarantine_records(lines_df(spark, [v for v, _ in cases])).orderBy("line_no"), ["status"])
    assert [g[0] for g in got] == [s for _, s in cases]


def test_g5_archive_lines_and_counts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "x.zip")
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.jsonl", "1\n2\n\n4\r\n5\n")
        zf.writestr("dir/", "")
        zf.writestr("b.jsonl", "x\ny\nz")
    got = rows(scan_zip_lines(spark, path).orderBy("member", "line_no"), ["member", "line_no", "value"])
    assert got == [("a.jsonl", 1, "1"), ("a.jsonl", 2, "2"), ("a.jsonl", 3, ""), ("a.jsonl", 4, "4\r"), ("a.jsonl", 5, "5"),
                   ("b.jsonl", 1, "x"), ("b.jsonl", 2, "y"), ("b.jsonl", 3, "z")]
    assert sorted(rows(count_zip_lines(spark, folder), ["member", "lines"])) == [("a.jsonl", 5), ("b.jsonl", 3)]
    ranged = scan_zip_lines(spark, path, start=2, stop=4)
    assert sorted(rows(ranged.groupBy("member").count())) == [("a.jsonl", 3), ("b.jsonl", 2)]
    with pytest.raises(FileNotFoundError):
        scan_zip_lines(spark, os.path.join(folder, "missing.zip"))


def test_g5_language_fallbacks(spark):
    items = spark.createDataFrame([("eng", "Q1860", 1), ("eng", "Q9", 2)], "code string, qid string, rank int")
    ents = spark.createDataFrame([("Q1860", "English", None, None)], "qid string, label string, description string, aliases array<string>")
    dim = L.language_dimension(items, ents)
    codes = spark.createDataFrame([("eng",), ("ger",), ("scr",), ("xxx",), (None,)], "code string")
    got = sorted(rows(L.resolve_codes(codes, "code", dim, "qid", "label")), key=str)
    assert got == sorted([("eng", "Q1860", "English"), ("ger", None, "German"), ("scr", None, "Undetermined"),
                          ("xxx", None, "Undetermined"), (None, None, None)], key=str)


def test_g5_bindings_and_decisions(spark):
    lookups = spark.createDataFrame(
        [("language_item", "eng", '{"results":{"bindings":[{"item":{"value":"http://www.wikidata.org/entity/Q1860"}}]}}'),
         ("language_item", "xxx", '{"results":{"bindings":[]}}'), ("language_item", "bad", "<html>error</html>")],
        "kind string, key string, response string",
    )
    got = dict((k, q) for k, _, q in rows(L.first_bindings(lookups)))
    assert got == {"eng": "Q1860", "xxx": None, "bad": None}
    decisions = spark.createDataFrame([("ice", "Q1", True), ("frost", "Q1", False)], "label string, qid string, result boolean")
    best = spark.createDataFrame([("frost", "Q1", "x", None), ("snow", "Q1", "x", None), ("ice", "Q1", "x", None)],
                                 "label string, best_qid string, entity_label string, description string")
    applied = dict((r[0], r[2]) for r in rows(T.apply_decisions(best, T.decision_verdicts(decisions))))
    assert applied == {"frost": None, "snow": None, "ice": "Q1"}
    counts = spark.createDataFrame([("snow", 1)], "label string, subjects long")
    queue = rows(T.review_queue(best, decisions, counts), ["label", "qid", "subjects"])
    assert queue == [("snow", "Q1", 1)]
    answers = spark.createDataFrame(
        [(1, "frost", "Q1", "y"), (2, "a", "Q2", ""), (3, "b", "Q3", "Yes"), (4, "c", "Q4", "no"), (5, "d", "Q5", "maybe"),
         (6, "e", "Q6", " y"), (7, "f", "Q7", None), (9, "g", "Q8", "n"), (8, "g", "Q8", "y")],
        "seq long, label string, qid string, answer string",
    ).withColumn("answered_at", F.current_timestamp())
    new = sorted((r[0], r[2]) for r in rows(T.record_decisions(decisions, answers)))
    assert new == [("a", True), ("b", True), ("c", False), ("g", True)]


def test_compat_outputs(spark):
    from biblio_spark.plans.extraction import ExtractOptions, build_articles, empty_articles
    from biblio_spark.sources.articles_store import ARTICLE_SCHEMA

    items = spark.createDataFrame([("eng", "Q1860", 1)], "code string, qid string, rank int")
    ents = spark.createDataFrame([("Q1860", "English", None, None)], "qid string, label string, description string, aliases array<string>")
    dim = L.language_dimension(items, ents)
    sub = S.subjects_table(one(spark, G3), dim, compat=True)
    labels = [r.label for r in sub.orderBy("subject_pos").collect()]
    assert "ice;snow" not in labels and labels.count(None) == 4
    assert S.subjects_non_swedish(sub, compat=True).count() == 6
    names = [r.full_name for r in C.contributor_full_names(one(spark, G2), compat=True).orderBy("contributor_pos").collect()]
    assert names == ["Kim Berg", "None None", "None None"]
    decisions = spark.createDataFrame([("ice", "Q1", True), ("frost", "Q1", False)], "label string, qid string, result boolean")
    assert dict((r[0], r[2]) for r in rows(T.decision_verdicts(decisions, compat=True))) == {"ice": True, "frost": True}
    assert dict((r[0], r[2]) for r in rows(T.decision_verdicts(decisions))) == {"ice": True, "frost": False}
    arts = build_articles(one(spark, G3), dim, ExtractOptions(compat=True)).first()
    assert len(arts.subjects) == 6
    # Made-up broken lines for the test.
    bad = lines_df(spark, ["{bad", ""]).select("archive", "member", "line_no")
    nulls = empty_articles(bad, ARTICLE_SCHEMA).collect()
    assert [(r.id, r.n_titles, r.n_contributors) for r in nulls] == [(None, 0, 0), (None, 0, 0)]


def test_extract_from_archives(spark):
    from biblio_spark.plans.extraction import extract_archives

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "d.zip")
    # Made-up records and one broken line for the test.
    body = "\n".join([json.dumps(G1), json.dumps(G3), "{bad", json.dumps(G2)]) + "\n"
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("s.jsonl", body)
    items = spark.createDataFrame([("eng", "Q1860", 1)], "code string, qid string, rank int")
    ents = spark.createDataFrame([("Q1860", "English", None, None)], "qid string, label string, description string, aliases array<string>")
    out = os.path.join(folder, "out")
    arts = extract_archives(spark, folder, items, ents, out)
    assert sorted(r.id for r in arts.collect()) == ["g1", "g2", "g3"]
    g1 = arts.where("id = 'g1'").first()
    assert g1.language_labels == ["English", "English"] and g1.doi == "10.1/new"
    assert [r.status for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["malformed_json"]
    only_two = extract_archives(spark, path, items, ents, os.path.join(folder, "out2"), start=1, stop=2)
    assert sorted(r.id for r in only_two.collect()) == ["g1", "g3"]
