"""Reports, language detection and identifier clusters against plain-Python versions."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from biblio_spark.plans import analysis, reports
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
    langs = B.Languages(q("select code, qid, rank from T(language_items)T"), q("select qid, label from T(entities)T"))
    subjects = []
    for key, _, m in ok:
        for pos, s in enumerate(B.subject_list(m) or []):
            qid, label = langs.resolve(s["language_code"])
            subjects.append(dict(s, key=key, pos=pos, id=B.txt(m["@id"]), language_qid=qid, language_label=label))
    return {"base": base, "ok": ok, "subjects": subjects, "langs": langs}


def test_identifier_coverage(spark, case):
    cols = ["url", "doi", "pmid", "scopusid", "isbn", "unknown_local_identifier", "libris_id", "patent_number", "isi", "hdl", "issn"]
    total = len(case["ok"])
    expected = []
    for c in cols:
        vals = [(B.txt(m["@id"]), B.identifiers(m)[c]) for _, _, m in case["ok"]]
        vals = [(i, v) for i, v in vals if v is not None]
        expected.append((c, len(vals), len({i for i, _ in vals}), len({v for _, v in vals}), round(len(vals) / total, 12)))
    got = [(a, b, c, d, round(e, 12)) for a, b, c, d, e in rows(reports.identifier_coverage(spark, case["base"]))]
    same(got, expected)


def test_duplicate_dois(spark, case):
    ids, lines = defaultdict(set), defaultdict(set)
    for key, _, m in case["ok"]:
        for e in m.get("identifiedBy") or []:
            if B.txt(e.get("@type")) == "DOI" and e.get("value") is not None:
                d = B.txt(e["value"]).strip().lower()
                ids[d].add(B.txt(m["@id"]))
                lines[d].add(key)
    same(rows(reports.duplicate_dois(spark, case["base"])), [(d, len(ids[d]), len(lines[d])) for d in ids if len(ids[d]) >= 2])


def _keyword_rows(case, non_empty=False):
    kw = [s for s in case["subjects"] if not s["uka_scheme"] and s["label"] is not None]
    return [s for s in kw if s["label"] != ""] if non_empty else kw


def test_top_keywords_per_language(spark, case):
    per = defaultdict(set)
    for s in _keyword_rows(case, True):
        per[(s["language_code"], s["label"])].add(s["id"])
    by_lang = defaultdict(list)
    for (lang, label), ids in per.items():
        by_lang[lang].append((-len(ids), label))
    expected = []
    for lang, items in by_lang.items():
        for r, (n, label) in enumerate(sorted(items)[:10]):
            expected.append((lang, r + 1, label, -n))
    same(rows(reports.top_keywords_per_language(spark, case["base"])), expected)


def test_approx_distinct_keywords(spark, case):
    labels, count = defaultdict(set), Counter()
    for s in _keyword_rows(case):
        labels[s["language_code"]].add(s["label"])
        count[s["language_code"]] += 1
    got = {r[0]: r[1:] for r in rows(reports.approx_distinct_keywords(spark, case["base"]))}
    assert set(got) == set(labels)
    for lang, ls in labels.items():
        est, n = got[lang]
        assert n == count[lang]
        assert est == len(ls) if len(ls) < 100 else abs(est - len(ls)) <= 0.05 * len(ls)


def test_cooccurrence_and_collaborations(spark, case):
    per_id = defaultdict(set)
    for s in _keyword_rows(case, True):
        per_id[s["id"]].add(s["label"])
    pairs = Counter()
    for labels in per_id.values():
        ls = sorted(labels)
        for i in range(len(ls)):
            for j in range(i + 1, len(ls)):
                pairs[(ls[i], ls[j])] += 1
    same(rows(reports.keyword_cooccurrence(spark, case["base"])), [(a, b, n) for (a, b), n in pairs.items() if n >= 2])
    orgs = defaultdict(set)
    for _, _, m in case["ok"]:
        for c in B.contributors(m):
            for a in c["affiliations"]:
                if a["local_identifier"] is not None:
                    orgs[B.txt(m["@id"])].add(a["local_identifier"])
    pairs = Counter()
    for o in orgs.values():
        os_ = sorted(o)
        for i in range(len(os_)):
            for j in range(i + 1, len(os_)):
                pairs[(os_[i], os_[j])] += 1
    same(rows(reports.organisation_collaborations(spark, case["base"])), [(a, b, n) for (a, b), n in pairs.items()])


def test_organisations_and_orcids(spark, case):
    arts, contribs, mentions = defaultdict(set), defaultdict(set), Counter()
    orcid_ids, orcid_names = defaultdict(set), defaultdict(Counter)
    for key, _, m in case["ok"]:
        rid = B.txt(m["@id"])
        for c in B.contributors(m):
            for a in c["affiliations"]:
                if not a["linked_to_person"] and a["name"] is not None:
                    k = (a["local_identifier"], a["name"])
                    arts[k].add(rid)
                    contribs[k].add((*key, c["contributor_pos"]))
                    mentions[k] += 1
            if c["orcid"] is not None:
                orcid_ids[c["orcid"]].add(rid)
                orcid_names[c["orcid"]][c["full_name"]] += 1
    same(rows(reports.articles_per_organisation(spark, case["base"])), [(*k, len(arts[k]), len(contribs[k]), mentions[k]) for k in arts])
    expected = []
    for o, ids in orcid_ids.items():
        names = {n: c for n, c in orcid_names[o].items() if n is not None}
        top = min(names.items(), key=lambda kv: (-kv[1], kv[0]))[0] if names else None
        expected.append((o, len(ids), len(names), top))
    same(rows(reports.articles_per_orcid(spark, case["base"])), expected)


def test_field_rollup_variants_titles(spark, case):
    field = defaultdict(lambda: [set(), set(), set(), set()])
    for _, _, m in case["ok"]:
        for e in B.inst(m).get("subject") or []:
            c = B.classify(e)
            if c["uka_scheme"] and c["uka_code_level"] is not None:
                f = field[c["code_text"][0]]
                f[0].add(B.txt(m["@id"]))
                f[{1: 1, 3: 2, 5: 3}[c["uka_code_level"]]].add(B.txt(m["@id"]))
    same(rows(reports.uka_field_rollup(spark, case["base"])), [(k, *[len(s) for s in v]) for k, v in field.items()])
    uses = Counter(s["label"] for s in _keyword_rows(case))
    forms = defaultdict(list)
    for label, n in uses.items():
        forms[unicodedata.normalize("NFC", label.strip().lower())].append((label, n))
    expected = []
    for form, ls in forms.items():
        if len(ls) >= 2:
            top = min(ls, key=lambda x: (-x[1], x[0]))[0]
            expected.append((form, len(ls), sum(n for _, n in ls), top))
    same(rows(reports.keyword_label_variants(spark, case["base"])), expected)
    ids, lines = defaultdict(set), Counter()
    for _, _, m in case["ok"]:
        t = B.titles(m)
        if t:
            norm = re.sub(r"\s+", " ", unicodedata.normalize("NFC", t[0]).lower()).strip()
            ids[norm].add(B.txt(m["@id"]))
            lines[norm] += 1
    same(rows(reports.shared_titles(spark, case["base"])), [(k, len(v), lines[k]) for k, v in ids.items() if len(v) >= 2])


def test_articles_per_language(spark, case):
    ids = defaultdict(set)
    for _, _, m in case["ok"]:
        codes = B.languages(m)
        for c in set(codes or []) or {None}:
            ids[c].add(B.txt(m["@id"]))
    expected = [(c, case["langs"].resolve(c)[1] if c is not None else None, len(v)) for c, v in ids.items()]
    same(rows(reports.articles_per_language(spark, case["base"])), expected)


def test_profile_subjects(spark, case):
    cols = ["label", "uka_code", "uka_code_level", "uka_label", "uka_scheme", "language_code", "language_qid", "language_label",
            "matched_wikidata_qid", "manually_matched"]
    expected = []
    for c in cols:
        vals = []
        for s in case["subjects"]:
            v = {"matched_wikidata_qid": None, "manually_matched": False}.get(c, s.get(c))
            if v is not None:
                vals.append(v)
        counts = Counter(vals)
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0] if counts else None
        top_text = None if top is None else ("true" if top is True else "false" if top is False else str(top))
        stats = [None] * 7
        if c in ("uka_code", "uka_code_level") and vals:
            xs = sorted(float(v) for v in vals)
            n = len(xs)
            mean = sum(xs) / n
            std = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1)) if n > 1 else None

            def q(p):
                pos = (n - 1) * p
                lo = math.floor(pos)
                hi = min(lo + 1, n - 1)
                return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)

            stats = [mean, std, xs[0], q(0.25), q(0.5), q(0.75), xs[-1]]
        expected.append((c, len(vals), len(counts), top_text, counts[top] if counts else None, *stats))

    def rnd(r):
        return tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in r)

    same([rnd(r) for r in rows(reports.profile_subjects(spark, case["base"]))], [rnd(r) for r in expected])


def test_sample_subjects_repeatable(spark, case):
    a = rows(reports.sample_subjects(spark, case["base"], n=3, seed=7))
    b = rows(reports.sample_subjects(spark, case["base"], n=3, seed=7))
    assert sorted(a) == sorted(b) and len(a) == min(3, len(case["subjects"]))
    every = {(s["key"][0], s["key"][1], s["key"][2], s["pos"], s["label"], s["uka_code"], s["language_code"]) for s in case["subjects"]}
    assert set(a) <= every and len(set(a)) == len(a)


def _trigrams(text):
    return [text[i:i + 3] for i in range(len(text) - 2) if text[i:i + 3].isalpha() and len(text[i:i + 3]) == 3]


def _text(m):
    s = B.inst(m).get("summary")
    if not s or s[0].get("label") is None:
        return None
    t = B.txt(s[0]["label"])[:500].lower()
    return t if t.strip() else None


def test_language_profiles_and_detection(spark, case):
    counts = defaultdict(Counter)
    for _, _, m in case["ok"]:
        codes = set(B.languages(m) or [])
        t = _text(m)
        if len(codes) == 1 and t is not None:
            counts[next(iter(codes))].update(_trigrams(t))
    profile = {}
    expected = []
    for lang, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:300]
        for r, (g, n) in enumerate(ranked):
            expected.append((lang, g, r + 1, 300 - r, n))
            profile.setdefault(g, {})[lang] = 300 - r
    same(rows(analysis.train_language_profiles(spark, case["base"])), expected)
    detected = []
    for key, _, m in case["ok"]:
        t = _text(m)
        scores = Counter()
        for g in _trigrams(t) if t else []:
            for lang, w in profile.get(g, {}).items():
                scores[lang] += w
        if scores:
            lang, s = min(scores.items(), key=lambda kv: (-kv[1], kv[0]))
            detected.append((*key, lang, s))
        else:
            detected.append((*key, None, None))
    same(rows(analysis.detect_abstract_language(spark, case["base"])), detected)


def test_identifier_clusters(spark, case):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = {}
    for key, _, m in case["ok"]:
        keys = ["id:" + B.txt(m["@id"])]
        for e in m.get("identifiedBy") or []:
            t = B.txt(e.get("@type"))
            if t in ("DOI", "PMID", "ISI") and e.get("value") is not None:
                v = B.txt(e["value"]).strip()
                keys.append(f"{t}:{v.lower() if t == 'DOI' else v}")
        nodes[key] = (B.txt(m["@id"]), keys)
        for k in keys:
            union(("line", key), ("node", k))
    comp = defaultdict(list)
    for key, (rid, _) in nodes.items():
        comp[find(("line", key))].append((key, rid))
    expected = []
    for members in comp.values():
        cid = min(r for _, r in members)
        for key, _ in members:
            expected.append((*key, cid, len(members), len({r for _, r in members})))
    same(rows(analysis.identifier_clusters(spark, case["base"])), expected)


def test_contributor_quantiles_within_rank_bounds(spark, case):
    per_member = defaultdict(list)
    for key, _, m in case["ok"]:
        per_member[key[1]].append(len(B.inst(m).get("contribution") or []))
    got = {r[0]: r[1:] for r in rows(reports.approx_contributor_quantiles(spark, case["base"]))}
    assert set(got) == set(per_member)
    for member, values in per_member.items():
        articles, p50, p90, p99, top = got[member]
        xs = sorted(values)
        n = len(xs)
        assert articles == n and top == xs[-1]
        for q, v in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_detection_accuracy(spark, case):
    det = {r[:3]: r[3] for r in rows(analysis.detect_abstract_language(spark, case["base"]))}
    per = defaultdict(lambda: [0, 0])
    for key, _, m in case["ok"]:
        codes = set(B.languages(m) or [])
        if len(codes) == 1 and det.get(key) is not None:
            declared = next(iter(codes))
            per[declared][0] += 1
            per[declared][1] += det[key] == declared
    expected = [(d, a, c, round(c / a, 9)) for d, (a, c) in per.items()]
    got = [(d, a, c, round(x, 9)) for d, a, c, x in rows(analysis.language_detection_accuracy(spark, case["base"]))]
    same(got, expected)


def test_identifier_clusters_long_chain(spark):
    from biblio_spark.operators import clusters as K

    # Made-up records for the test: line i shares a DOI with line i + 1 and a PMID with line i + 2,
    # with ids in decreasing order so the smallest id sits at the far end of the chain.
    n = 120
    recs = []
    for i in range(n):
        ids = [{"@type": "DOI", "value": f" 10.1/C{i} "}, {"@type": "PMID", "value": f"p{i}"}]
        if i + 1 < n:
            ids.append({"@type": "DOI", "value": f"10.1/c{i + 1}"})
        recs.append(("z.zip", "m.jsonl", i + 1, f"r{n - i:04d}", ids))
    df = spark.createDataFrame(recs, "archive string, member string, line_no bigint, id string, identifiedBy array<struct<`@type`: string, value: string>>")
    got = rows(K.identifier_clusters(df))
    assert {r[3] for r in got} == {"r0001"} and {r[4] for r in got} == {n} and {r[5] for r in got} == {n}


def test_language_mismatches(spark, case):
    det = {r[:3]: (r[3], r[4]) for r in rows(analysis.detect_abstract_language(spark, case["base"]))}
    expected = []
    for key, _, m in case["ok"]:
        codes = set(B.languages(m) or [])
        lang, score = det.get(key, (None, None))
        if len(codes) == 1 and lang is not None and lang != next(iter(codes)):
            expected.append((*key, B.txt(m["@id"]), next(iter(codes)), lang, score))
    same(rows(analysis.language_mismatches(spark, case["base"])), expected)


def test_hot_identifier_and_member_stay_whole(spark):
    from biblio_spark.operators import clusters as K
    from biblio_spark.operators.records import count_lines

    # Made-up rows for the test: a third of the lines share one DOI and sit in one member.
    n = 300
    recs = []
    for i in range(n):
        hot = i % 3 == 0
        ids = [{"@type": "DOI", "value": "10.9/HOT" if hot else f"10.9/{i}"}]
        recs.append(("h.zip", "hot.jsonl" if hot else f"m{i % 7}.jsonl", i + 1, f"id{i:04d}", ids))
    df = spark.createDataFrame(recs, "archive string, member string, line_no bigint, id string, identifiedBy array<struct<`@type`: string, value: string>>")
    got = rows(K.identifier_clusters(df))
    hot = [r for r in got if r[1] == "hot.jsonl"]
    assert len(got) == n and {r[3] for r in hot} == {"id0000"} and {r[4] for r in hot} == {n // 3}
    assert all(r[4] == 1 for r in got if r[1] != "hot.jsonl")
    counts = dict((r[1], r[2]) for r in rows(count_lines(df.withColumn("value", df["id"]))))
    assert counts["hot.jsonl"] == n // 3 and sum(counts.values()) == n
