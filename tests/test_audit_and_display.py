"""Anomaly counts, display strings and digests against plain-Python versions."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from biblio_spark.plans import linking, reports
from tests import brute_force as B
from tests.conftest import rows
from tests.test_linking_brute_force import _candidates


def same(a, b):
    assert Counter(a) == Counter(b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"

    def q(sql):
        return duckdb.sql(sql.replace("T(", f"'{base}/").replace(")T", ".parquet'")).fetchall()

    ok = B.ok_records(q("select archive, member, line_no, value from T(dump_lines)T"))
    langs = B.Languages(q("select code, qid, rank from T(language_items)T"), q("select qid, label from T(entities)T"))
    subjects = [(k, pos, B.txt(m["@id"]), s) for k, _, m in ok for pos, s in enumerate(B.subject_list(m) or [])]
    labels = {s["label"] for _, _, _, s in subjects if not s["uka_scheme"] and s["label"] is not None}
    return {"base": base, "ok": ok, "langs": langs, "subjects": subjects, "labels": labels,
            "entities": q("select qid, label, description, aliases from T(entities)T")}


def subject_text(s, langs):
    lang = "no language code found" if s["language_code"] is None else langs.resolve(s["language_code"])[1]
    if s["uka_scheme"]:
        if s["uka_code_level"] is None or s["uka_label"] is None:
            return None
        return f"UKÄ: {s['uka_label']} ({lang})\nUKÄ level {s['uka_code_level']}: {s['uka_code']}\n"
    return None if s["label"] is None else f"Non-UKÄ: {s['label']} ({lang})"


def test_audit_anomalies(spark, case):
    n = Counter()
    uses = Counter()
    for _, _, m in case["ok"]:
        for e in m.get("identifiedBy") or []:
            t = B.txt(e.get("@type"))
            if t not in B.ID_TYPES:
                n[("identifier_type", t)] += 1
        for c in B.inst(m).get("contribution") or []:
            agent = c.get("agent")
            if agent is not None and B.txt(agent.get("@type")) not in ("Person", "Organization"):
                n[("agent_type", B.txt(agent.get("@type")))] += 1
            for a in c.get("hasAffiliation") or []:
                t = B.txt(a.get("@type"))
                if t is None or t.strip() != "Organization":
                    n[("affiliation_type", t)] += 1
        for e in B.inst(m).get("subject") or []:
            s = e.get("inScheme")
            if isinstance(s, dict) and s.get("code") is not None and B.txt(s["code"]) != "uka.se":
                n[("subject_scheme", B.txt(s["code"]))] += 1
            c = B.classify(e)
            if c["uka_scheme"] and c["code_text"] is not None and c["uka_code_level"] is None:
                n[("uka_code", c["code_text"])] += 1
        for code in B.languages(m) or []:
            uses[code] += 1
        for s in B.subject_list(m) or []:
            if s["language_code"] is not None:
                uses[s["language_code"]] += 1
        for c in B.contributors(m):
            for a in c["affiliations"]:
                uses[a["language_code"] or "und"] += 1
    for code, u in uses.items():
        if case["langs"].qid.get(code) is None:
            n[("language_unresolved", code)] += u
    cands, _ = _candidates(case)
    for _, _, _, s in case["subjects"]:
        if not s["uka_scheme"] and s["label"] is not None and not cands.get(s["label"]):
            n[("keyword_without_candidate", s["label"])] += 1
    same(rows(reports.audit_anomalies(spark, case["base"])), [(k, v, c) for (k, v), c in n.items()])


def test_display_labels(spark, case):
    expected = []
    for key, pos, _, s in case["subjects"]:
        expected.append(("subject", *key, pos, -1, subject_text(s, case["langs"])))
    for key, _, m in case["ok"]:
        for c in B.contributors(m):
            for j, a in enumerate(c["affiliations"]):
                label = case["langs"].resolve(a["language_code"] or "und")[1]
                expected.append(("affiliation", *key, c["contributor_pos"], j, None if a["name"] is None else f"{a['name']} ({label})"))
    same(rows(reports.display_labels(spark, case["base"])), expected)


def test_article_digests(spark, case):
    expected = []
    by_key = {}
    for key, pos, _, s in case["subjects"]:
        by_key.setdefault(key, []).append((pos, s))
    for key, _, m in case["ok"]:
        ids = B.identifiers(m)
        subs = [s for _, s in sorted(by_key.get(key, []), key=lambda x: x[0])]
        non_swe = [s for s in subs if s["language_code"] != "swe"]

        def join(items):
            return "; ".join(t for t in (subject_text(s, case["langs"]) for s in items) if t is not None)

        def level(n):
            return join([s for s in non_swe if s["uka_code"] is not None and s["uka_code_level"] == n])

        t = B.titles(m)
        text = "\n".join([
            f"id:{B.txt(m['@id'])}", f"titles:{'; '.join(t) if t else ''}", f"url:{ids['url'] or ''}", f"doi:{ids['doi'] or ''}",
            f"pmid:{ids['pmid'] or ''}", f"scopusid:{ids['scopusid'] or ''}",
            f"non-swedish UKÄ level five subjects: {level(5)}", f"non-swedish UKÄ level three subjects: {level(3)}",
            f"non-swedish UKÄ level one subjects: {level(1)}",
            f"non-swedish non-UKÄ subjects: {join([s for s in non_swe if s['uka_code'] is None])}",
        ])
        expected.append((*key, text))
    same(rows(reports.article_digests(spark, case["base"])), expected)
