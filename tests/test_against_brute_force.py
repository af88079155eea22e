"""Spark operators against the plain-Python model, on the sf0.01 tables and on
the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from biblio_spark.plans import extraction, linking, reports, tables
from tests import brute_force as B
from tests.conftest import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    lines = duckdb.sql(f"select archive, member, line_no, value from '{base}/dump_lines.parquet'").fetchall()
    items = duckdb.sql(f"select code, qid, rank from '{base}/language_items.parquet'").fetchall()
    ents = duckdb.sql(f"select qid, label from '{base}/entities.parquet'").fetchall()
    return {"base": base, "lines": lines, "ok": B.ok_records(lines), "langs": B.Languages(items, ents)}


def same(actual, expected):
    assert Counter(actual) == Counter(expected)


def test_quarantine_statuses(spark, case):
    got = rows(tables.quarantine_records(spark, case["base"]))
    same(got, [(a, m, n, B.status(v)) for a, m, n, v in case["lines"]])


def test_parse_records(spark, case):
    expected = []
    for a, m, n, v in case["lines"]:
        rec = B.load(v)
        is_json = rec is not B.BAD
        if is_json and isinstance(rec, dict):
            master = rec.get("master") if isinstance(rec.get("master"), dict) else {}
            inst = master.get("instanceOf")
            inst_d = inst if isinstance(inst, dict) else {}

            def size(x):
                return len(x) if isinstance(x, list) else None

            rid = master.get("@id")
            expected.append((a, m, n, True, rid if isinstance(rid, str) else None, isinstance(inst, dict),
                             size(master.get("identifiedBy")), size(inst_d.get("hasTitle")), size(inst_d.get("contribution"))))
        else:
            expected.append((a, m, n, is_json, None, False, None, None, None))
    same(rows(tables.parse_records(spark, case["base"])), expected)


def test_pivot_identifiers(spark, case):
    cols = ["url", "doi", "pmid", "scopusid", "isbn", "unknown_local_identifier", "libris_id", "patent_number", "isi", "hdl", "issn"]
    expected = []
    for key, _, master in case["ok"]:
        ids = B.identifiers(master)
        expected.append((*key, B.txt(master["@id"]), *[ids[c] for c in cols]))
    same(rows(tables.pivot_identifiers(spark, case["base"])), expected)


def test_lists_and_counts(spark, case):
    t, ab, la, co = [], [], [], []
    for key, _, master in case["ok"]:
        ti, a, lg = B.titles(master), B.abstracts(master), B.languages(master)
        t.append((*key, None if ti is None else tuple(ti), ti[0] if ti else None, B.size0(ti)))
        ab.append((*key, None if a is None else tuple(a), a[0] if a else None, B.size0(a)))
        la.append((*key, None if lg is None else tuple(lg), B.size0(lg)))
        co.append((*key, B.size0(a), len(B.inst(master).get("contribution") or []), B.size0(lg), B.size0(ti)))
    same(rows(tables.extract_titles(spark, case["base"])), t)
    same(rows(tables.extract_abstracts(spark, case["base"])), ab)
    same(rows(tables.extract_languages(spark, case["base"])), la)
    same(rows(tables.article_counts(spark, case["base"])), co)


def test_classify_and_levels(spark, case):
    cls, lv = [], []
    for key, _, master in case["ok"]:
        for i, e in enumerate(B.inst(master).get("subject") or []):
            c = B.classify(e)
            cls.append((*key, i, c["uka_scheme"], c["uka_code"], c["uka_code_level"], c["uka_label"], c["keyword_label"], c["language_code"]))
            if c["uka_scheme"]:
                lv.append((*key, i, c["code_text"], c["uka_code"], c["uka_code_level"]))
    same(rows(tables.classify_subjects(spark, case["base"])), cls)
    same(rows(tables.subject_code_levels(spark, case["base"])), lv)


def test_split_keywords(spark, case):
    expected = []
    for key, _, master in case["ok"]:
        for i, e in enumerate(B.inst(master).get("subject") or []):
            c = B.classify(e)
            if not c["uka_scheme"] and c["keyword_label"] is not None:
                for j, tok in enumerate(B.tokens(c["keyword_label"])):
                    expected.append((*key, i, j, tok, c["language_code"] or "und"))
    same(rows(tables.split_keywords(spark, case["base"])), expected)


def _subject_rows(case):
    out = []
    for key, _, master in case["ok"]:
        for pos, s in enumerate(B.subject_list(master) or []):
            qid, label = case["langs"].resolve(s["language_code"])
            out.append((*key, B.txt(master["@id"]), pos, s["label"], s["uka_code"], s["uka_code_level"], s["uka_label"],
                        s["uka_scheme"], s["language_code"], qid, label, None, False))
    return out


def test_subjects_table_and_filters(spark, case):
    expected = _subject_rows(case)
    same(rows(tables.subjects_table(spark, case["base"])), expected)
    # expected: archive, member, line_no, id, subject_pos, label, uka_code, level, uka_label, scheme, language_code, ...
    non_swe = [r for r in expected if r[10] != "swe"]
    pick = [(r[0], r[1], r[2], r[4], r[5], r[6], r[7], r[10]) for r in non_swe]
    same(rows(tables.subjects_non_swedish(spark, case["base"])), pick)
    same(rows(tables.keywords_non_swedish(spark, case["base"])), [p for p in pick if p[5] is None])
    same(rows(tables.coded_non_swedish(spark, case["base"])), [p for p in pick if p[5] is not None])
    lvl = [(p[6], p[0], p[1], p[2], p[3], p[5], p[7]) for p in pick if p[5] is not None and p[6] is not None]
    same(rows(tables.coded_non_swedish_at_level(spark, case["base"])), lvl)
    coded = [(r[0], r[1], r[2], r[4], r[6], r[7], r[8], r[10]) for r in expected if r[6] is not None]
    same(rows(tables.coded_subjects(spark, case["base"])), coded)
    coded_lvl = [(c[5], c[0], c[1], c[2], c[3], c[4], c[6], c[7]) for c in coded if c[5] is not None]
    same(rows(tables.coded_subjects_at_level(spark, case["base"])), coded_lvl)
    per = {}
    for r in non_swe:
        if r[6] is not None and r[7] == 3:
            per.setdefault((r[6], r[8]), set()).add(r[3])
    same(rows(tables.uka_code_article_counts(spark, case["base"])), [(c, lab, len(s)) for (c, lab), s in per.items()])


def test_contributors(spark, case):
    ext, names, orgs, flat, ctab, atab = [], [], [], [], [], []
    for key, _, master in case["ok"]:
        rid = B.txt(master["@id"])
        for c in B.contributors(master):
            p = c["contributor_pos"]
            ext.append((*key, p, c["is_person"], c["given_name"], c["family_name"], c["orcid"], c["local_identifier"]))
            names.append((*key, p, c["full_name"]))
            affs = c["affiliations"]
            if c["is_org_agent"]:
                a = affs[0]
                orgs.append((*key, p, a["name"], a["language_code"], a["local_identifier"], a["url"], a["has_nested_affiliations"], True))
            flat.append((*key, p, tuple(a["name"] for a in affs), tuple(a["linked_to_person"] for a in affs), len(affs)))
            ctab.append((*key, p, rid, c["given_name"], c["family_name"], c["full_name"], c["orcid"], c["local_identifier"],
                         tuple(a["name"] for a in affs) if affs else None))
            for j, a in enumerate(affs):
                atab.append((*key, p, j, rid, a["name"], a["language_code"] or "und", a["local_identifier"], a["url"],
                             a["has_nested_affiliations"], a["linked_to_person"]))
    base = case["base"]
    same(rows(tables.extract_contributors(spark, base)), ext)
    same(rows(tables.contributor_full_names(spark, base)), names)
    same(rows(tables.organisation_agents(spark, base)), orgs)
    same(rows(tables.flatten_affiliations(spark, base)), flat)
    same(rows(tables.contributors_table(spark, base)), ctab)
    same(rows(tables.affiliations_table(spark, base)), atab)


def test_normalise_affiliations(spark, case):
    expected = []
    for key, _, master in case["ok"]:
        for p, c in enumerate(B.inst(master).get("contribution") or []):
            for j, e in enumerate(c.get("hasAffiliation") or []):
                a = B.direct_affiliation(e)
                expected.append((*key, p, j, a["is_organisation"], a["name"], a["language_code"], a["local_identifier"], a["url"],
                                 a["has_nested_affiliations"], a["n_children"]))
    same(rows(tables.normalise_affiliations(spark, case["base"])), expected)


def test_extract_articles_full_row(spark, case):
    got = rows(extraction.extract_articles_flat(spark, case["base"]))
    expected = []
    for key, _, master in case["ok"]:
        ids = B.identifiers(master)
        ti, a, lg = B.titles(master), B.abstracts(master), B.languages(master)
        res = [case["langs"].resolve(c) for c in lg] if lg is not None else None
        expected.append((
            *key, B.txt(master["@id"]), ids["doi"], ids["isbn"], ids["isi"], ids["issn"], ids["patent_number"], ids["pmid"],
            ids["scopusid"], ids["url"], ids["hdl"], ids["libris_id"], ids["unknown_local_identifier"],
            None if ti is None else tuple(ti), None if a is None else tuple(a), None if lg is None else tuple(lg),
            None if res is None else tuple(r[0] for r in res), None if res is None else tuple(r[1] for r in res),
            ti[0] if ti else None, a[0] if a else None, B.size0(ti), B.size0(a), B.size0(lg),
            len(B.inst(master).get("contribution") or []),
        ))
    same(got, expected)


def test_language_ids_and_labels(spark, case):
    uses = Counter()
    for _, _, master in case["ok"]:
        for c in B.languages(master) or []:
            uses[c] += 1
        for s in B.subject_list(master) or []:
            if s["language_code"] is not None:
                uses[s["language_code"]] += 1
        for c in B.contributors(master):
            for a in c["affiliations"]:
                uses[a["language_code"] or "und"] += 1
    langs = case["langs"]
    same(rows(linking.resolve_language_ids(spark, case["base"])), [(c, langs.qid.get(c), n) for c, n in uses.items()])
    same(rows(linking.label_languages(spark, case["base"])), [(c, *langs.resolve(c)) for c in uses])


def test_duplicate_record_ids(spark, case):
    by_id = {}
    for key, value, master in case["ok"]:
        by_id.setdefault(B.txt(master["@id"]), []).append((key, value))
    expected = []
    for rid, entries in by_id.items():
        if len(entries) >= 2:
            first = min(k for k, _ in entries)
            expected.append((rid, len(entries), len({v for _, v in entries}), len({k[:2] for k, _ in entries}), *first))
    same(rows(reports.duplicate_record_ids(spark, case["base"])), expected)
