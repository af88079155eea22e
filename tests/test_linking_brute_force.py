"""Language lookups and topic linking against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, timedelta

import duckdb
import pytest

from biblio_spark.plans import linking
from tests import brute_force as B
from tests.conftest import rows


def same(actual, expected):
    assert Counter(actual) == Counter(expected)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"

    def q(sql):
        return duckdb.sql(sql.replace("T(", f"'{base}/").replace(")T", ".parquet'")).fetchall()

    lines = q("select archive, member, line_no, value from T(dump_lines)T")
    ok = B.ok_records(lines)
    subject_rows = [s for _, _, m in ok for s in (B.subject_list(m) or [])]
    return {
        "base": base,
        "ok": ok,
        "subjects": subject_rows,
        "labels": {s["label"] for s in subject_rows if not s["uka_scheme"] and s["label"] is not None},
        "entities": q("select qid, label, description, aliases from T(entities)T"),
        "decisions": q("select label, qid, result from T(decisions)T"),
        "answers": q("select seq, label, qid, answer, answered_at from T(review_answers)T"),
        "lookups": q("select kind, key, response, fetched_on from T(stored_lookups)T"),
    }


def _candidates(case):
    index = {}
    for qid, label, _, aliases in case["entities"]:
        terms = [(label, "label")] + [(a, "alias") for a in (aliases or [])]
        for term, source in terms:
            if term is None:
                continue
            n = term.lower().strip()
            if not n:
                continue
            words = n.split(" ")
            for k in range(1, len(words) + 1):
                index.setdefault(" ".join(words[:k]), []).append((qid, "exact" if k == len(words) else "prefix", source))
    info = {qid: (label, desc) for qid, label, desc, _ in case["entities"]}
    out = {}
    for label in case["labels"]:
        n = label.lower().strip()
        if not n:
            continue
        best = {}
        for qid, kind, source in index.get(n, []):
            key = (kind != "exact", source != "label")
            if qid not in best or key < best[qid]:
                best[qid] = key
        ordered = sorted(best.items(), key=lambda kv: (kv[1], int(re.search(r"[0-9]+", kv[0]).group()), kv[0]))
        out[label] = [
            (label, r + 1, qid, "prefix" if k[0] else "exact", "alias" if k[1] else "label", *info[qid])
            for r, (qid, k) in enumerate(ordered)
        ]
    return out, info


def test_topic_candidates_and_best(spark, case):
    cands, info = _candidates(case)
    same(rows(linking.topic_candidates(spark, case["base"])), [r for v in cands.values() for r in v])
    best = []
    for label in case["labels"]:
        c = cands.get(label) or []
        best.append((label, c[0][2], c[0][5], c[0][6]) if c else (label, None, None, None))
    same(rows(linking.best_topic(spark, case["base"])), best)


def test_decisions(spark, case):
    verdict = {}
    for label, qid, result in case["decisions"]:
        verdict[(label, qid)] = verdict.get((label, qid), False) or result
    same(rows(linking.decision_verdicts(spark, case["base"])), [(k[0], k[1], v) for k, v in verdict.items()])
    cands, info = _candidates(case)
    applied, queue = [], []
    label_uses = Counter(s["label"] for s in case["subjects"] if s["label"] is not None)
    for label in case["labels"]:
        c = cands.get(label) or []
        qid = c[0][2] if c else None
        matched = qid if qid is not None and verdict.get((label, qid)) else None
        applied.append((label, qid, matched, matched is not None))
        if qid is not None and (label, qid) not in verdict:
            queue.append((label, qid, c[0][5], c[0][6], label_uses[label]))
    same(rows(linking.apply_decisions(spark, case["base"])), applied)
    same(rows(linking.review_queue(spark, case["base"])), queue)
    link = []
    by_label = {a[0]: a for a in applied}
    for key, _, master in case["ok"]:
        for pos, s in enumerate(B.subject_list(master) or []):
            if not s["uka_scheme"] and s["label"] is not None:
                a = by_label[s["label"]]
                link.append((*key, pos, s["label"], a[1], a[2], a[3]))
    same(rows(linking.link_subject_topics(spark, case["base"])), link)


def _verdict(answer):
    if answer is None:
        return None
    if answer == "" or answer[:1] in ("y", "Y"):
        return True
    if answer[:1] in ("n", "N"):
        return False
    return None


def test_record_decisions(spark, case):
    stored = {(lab, q) for lab, q, _ in case["decisions"]}
    first = {}
    for seq, label, qid, answer, at in case["answers"]:
        v = _verdict(answer)
        if v is None or (label, qid) in stored:
            continue
        if (label, qid) not in first or seq < first[(label, qid)][2]:
            first[(label, qid)] = (v, at, seq)
    expected = [(k[0], k[1], v[0], v[1], v[2]) for k, v in first.items()]
    got = rows(linking.record_decisions(spark, case["base"]), ["label", "qid", "result", "decided_at", "seq"])
    same([(a, b, c, d.replace(tzinfo=None) if d else d, e) for a, b, c, d, e in got],
         [(a, b, c, d.replace(tzinfo=None) if d else d, e) for a, b, c, d, e in expected])


def _strict(text):
    v = B.load(text)
    return None if v is B.BAD else v


def _first_binding(response):
    v = _strict(response)
    try:
        value = v["results"]["bindings"][0]["item"]["value"]
    except (TypeError, KeyError, IndexError):
        return None
    return value.rsplit("/", 1)[-1] if isinstance(value, str) else None


def test_first_bindings(spark, case):
    pairs = {(k, r) for kind, k, r, _ in case["lookups"] if kind == "language_item"}
    same(rows(linking.first_bindings(spark, case["base"])), [(k, r, _first_binding(r)) for k, r in pairs])


def test_search_hits(spark, case):
    expected = []
    for key, fetched, response in {(k, f, r) for kind, k, r, f in case["lookups"] if kind == "search"}:
        v = _strict(response)
        success = v.get("success") if isinstance(v, dict) else None
        if isinstance(success, (int, float)) and not isinstance(success, bool) and success == 1:
            hits = v.get("search") if isinstance(v.get("search"), list) else []
            for i, h in enumerate(hits):
                h = h if isinstance(h, dict) else {}
                aliases = h.get("aliases")
                expected.append((key, fetched, "ok", i + 1, h.get("id"), h.get("label"), h.get("description"),
                                 tuple(aliases) if isinstance(aliases, list) else None))
        else:
            expected.append((key, fetched, "rejected", None, None, None, None, None))
    same(rows(linking.search_hits(spark, case["base"])), expected)


def _latest(case, kind):
    best = {}
    for k, key, response, fetched in case["lookups"]:
        if k != kind:
            continue
        order = (-fetched.toordinal(), response)
        if key not in best or order < best[key][0]:
            best[key] = (order, response)
    return {k: v[1] for k, v in best.items()}


def test_build_language_dimension(spark, case):
    codes = _latest(case, "language_item")
    labels = _latest(case, "entity_label")
    expected = []
    for code, response in codes.items():
        qid = _first_binding(response)
        label = None
        if qid is not None and qid in labels:
            v = _strict(labels[qid])
            try:
                label = v["entities"][qid]["labels"]["en"]["value"]
            except (TypeError, KeyError):
                label = None
        expected.append((code, qid, label))
    same(rows(linking.build_language_dimension(spark, case["base"])), expected)


def test_stale_lookup_keys(spark, case):
    as_of = date(2026, 7, 1)
    fresh = {(k, key) for k, key, _, f in case["lookups"] if as_of - timedelta(days=50) <= f <= as_of}
    resolved = rows(linking.resolve_language_ids(spark, case["base"]), ["code", "qid"])
    needed = {("language_item", c) for c, _ in resolved} | {("entity_label", q) for _, q in resolved if q is not None}
    needed |= {("search", lab) for lab in case["labels"]}
    same(rows(linking.stale_lookup_keys(spark, case["base"])), [n for n in needed if n not in fresh])
