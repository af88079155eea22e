"""Tables built across records against union-find and plain loops."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import duckdb
import pytest

from biblio_spark.operators.components import connected_components
from biblio_spark.plans import registers
from tests import brute_force as B
from tests.conftest import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    lines = duckdb.sql(f"select archive, member, line_no, value from '{base}/dump_lines.parquet'").fetchall()
    return base, sorted(B.ok_records(lines), key=lambda r: r[0])


def union_find(edges):
    """node -> smallest node that it is linked to."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def link_values(master):
    for e in master.get("identifiedBy") or []:
        kind, value = B.txt(e.get("@type")), B.txt(e.get("value"))
        if kind in ("DOI", "PMID", "ISI") and value is not None:
            yield kind, value.strip().lower() if kind == "DOI" else value.strip()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(400)] + [(7000, 7000), (5001, 5000), (5000, 5001)]
    found = connected_components(spark.createDataFrame([*edges, (None, 3), (8000, None)], "x long, y long"))
    expected = {n: c for n, c in union_find(edges).items() if n != 7000}
    assert {r.node: r.component for r in found.collect()} == expected and found.count() == len(expected)
    assert connected_components(found.where("false")).isEmpty()


def test_merged_articles(spark, case, tmp_path):
    base, ok = case
    first_with = {}
    for _, _, m in ok:
        for value in link_values(m):
            first_with.setdefault(value, B.txt(m["@id"]))
    groups = union_find([(B.txt(m["@id"]), first_with[v]) for _, _, m in ok for v in link_values(m)] + [(B.txt(m["@id"]),) * 2 for _, _, m in ok])
    members = defaultdict(list)
    for _, _, m in ok:
        members[groups[B.txt(m["@id"])]].append(m)
    order = ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url", "hdl", "libris_id", "unknown_local_identifier"]
    expected = []
    for cluster, lines in members.items():
        ids = [B.identifiers(m) for m in lines]
        picked = [next((i[c] for i in ids if i[c] is not None), None) for c in order]
        lists = [next((tuple(v) for m in lines if (v := f(m))), None) for f in (B.titles, B.abstracts, B.languages)]
        counts = [next((len(v) for m in lines if (v := f(m))), 0) for f in (B.contributors, B.subject_list)]
        expected.append((cluster, tuple(sorted({B.txt(m["@id"]) for m in lines})), len(lines), *picked, *lists, *counts))
    got = rows(registers.deduplicate_articles(spark, base, str(tmp_path)))
    assert Counter(got) == Counter(expected)
    assert sum(r[2] for r in got) == len(ok) and len({i for r in got for i in r[1]}) == sum(len(r[1]) for r in got)
    stored = spark.read.parquet(f"{tmp_path}/articles")
    assert stored.where("coalesce(size(contributors), 0) != n_contributors OR coalesce(size(subjects), 0) != n_subjects").isEmpty()


def test_research_output(spark, case):
    base, ok = case
    first_with = {}
    for _, _, m in ok:
        for value in link_values(m):
            first_with.setdefault(value, B.txt(m["@id"]))
    groups = union_find([(B.txt(m["@id"]), first_with[v]) for _, _, m in ok for v in link_values(m)] + [(B.txt(m["@id"]),) * 2 for _, _, m in ok])
    articles = defaultdict(list)
    for _, _, m in ok:
        articles[groups[B.txt(m["@id"])]].append(m)
    parts = defaultdict(lambda: defaultdict(float))
    for article, lines in articles.items():
        contributions = next((c for m in lines if (c := B.inst(m).get("contribution"))), [{}])
        subjects = next((B.inst(m)["subject"] for m in lines if B.subject_list(m)), [])
        fields = {c["code_text"][0] for c in map(B.classify, subjects) if c["uka_code_level"]} or {None}
        for c in contributions:
            agent = c.get("agent") or {}
            names = {B.direct_affiliation(e)["local_identifier"] for e in c.get("hasAffiliation") or []}
            if B.txt(agent.get("@type")) == "Organization":
                names.add(B.last_of(agent.get("identifiedBy"), "Local"))
            for name in names - {None} or {None}:
                for field in fields:
                    parts[name, field][article] += 1 / len(contributions) / len(names - {None} or {None}) / len(fields)
    got = {(r.organisation, r.field): (r.articles, r.output) for r in registers.report_research_output(spark, base).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(p) for k, p in parts.items()}
    assert all(output == pytest.approx(sum(parts[k].values())) for k, (_, output) in got.items())
    assert sum(output for _, output in got.values()) == pytest.approx(len(articles))


def test_person_register(spark, case):
    base, ok = case
    found = []
    for key, _, m in ok:
        for c in B.contributors(m):
            orcid, local = ((c[k] or "").strip() or None for k in ("orcid", "local_identifier"))
            if c["is_person"] and (orcid or local):
                found.append(((*key, c["contributor_pos"]), B.txt(m["@id"]), c["full_name"], orcid, local and (key[1], local)))
    groups = union_find([(("o", f[3] or f[4]), ("l", f[4])) if f[3] and f[4] else (("o", f[3]),) * 2 if f[3] else (("l", f[4]),) * 2 for f in found])
    persons = defaultdict(list)
    for f in found:
        persons[groups[("o", f[3]) if f[3] else ("l", f[4])]].append(f)
    expected = []
    for contributions in persons.values():
        names = Counter(f[2] for f in contributions if f[2] is not None)
        name = min(names, key=lambda n: (-names[n], n)) if names else None
        orcids = tuple(sorted({f[3] for f in contributions if f[3]}))
        expected.append((*min(contributions)[0], orcids, name, len(names), len({f[1] for f in contributions}), len(contributions)))
    got = rows(registers.build_person_register(spark, base))
    assert Counter(got) == Counter(expected)


def test_persons_are_joined_by_identifiers_and_not_by_names(spark):
    from biblio_spark.operators.records import usable_records
    from biblio_spark.operators.registers import identified_persons, person_register

    def person(given, *identifiers):
        return {"agent": {"@type": "Person", "givenName": given, "identifiedBy": [{"@type": t, "value": v} for t, v in identifiers]}}

    # Made-up contributors: a chain over two sources, one local identifier used in both for different people, and blank identifiers.
    made_up = [
        ("a.jsonl", [person("Kim", ("ORCID", " 0-1 "), ("Local", "x")), person("Kim", ("Local", "y")), person("Kim", ("ORCID", "\u00a0"), ("Local", " "))]),
        ("b.jsonl", [person("K.", ("ORCID", "0-1"), ("Local", "y")), person("K.", ("Local", "y")), person("Ali", ("ORCID", "0-2"), ("Local", "y"))]),
        ("b.jsonl", [person("Ali", ("ORCID", "0-2")), person("Bo", ("Local", "x")), person(None, ("Local", "x"))]),
    ]
    lines = [
        ("z", member, i, json.dumps({"master": {"@id": f"id{i // 2}", "instanceOf": {"contribution": c}}})) for i, (member, c) in enumerate(made_up)
    ]
    records = usable_records(spark.createDataFrame(lines, "archive string, member string, line_no long, value string"))
    expected = [
        ("z", "a.jsonl", 0, 0, ("0-1", "0-2"), "Ali", 3, 2, 5), ("z", "a.jsonl", 0, 1, (), "Kim", 1, 1, 1), ("z", "b.jsonl", 2, 1, (), "Bo", 1, 1, 2),
    ]
    assert sorted(rows(person_register(identified_persons(records)))) == expected


def test_classification_dimension(spark, case, tmp_path):
    base, ok = case
    uses = [(key, B.txt(m["@id"]), B.classify(e)) for key, _, m in ok for e in B.inst(m).get("subject") or []]
    uses = [(key, id_, c) for key, id_, c in uses if c["uka_code_level"]]
    expected = []
    for code in {c["code_text"] for _, _, c in uses}:
        own = [(id_, c) for _, id_, c in uses if c["code_text"] == code]
        level = len(code)
        labels = []
        for language in ("eng", "swe"):
            n = Counter(c["uka_label"] for _, c in own if c["language_code"] == language and c["uka_label"] is not None)
            labels.append(min(n, key=lambda label: (-n[label], label)) if n else None)
        parent = {1: None, 3: code[:1], 5: code[:3]}[level]
        expected.append((code, own[0][1]["uka_code"], level, parent, *labels, len({id_ for id_, _ in own})))
    assert Counter(rows(registers.build_classification_dimension(spark, base, str(tmp_path)))) == Counter(expected)
    links = rows(spark.read.parquet(f"{tmp_path}/article_codes"))
    assert Counter(links) == Counter({(*key, c["code_text"]) for key, _, c in uses})


def test_ties_between_labels_go_to_the_smaller(spark):
    from biblio_spark.operators.registers import classification_dimension

    # Made-up uses of one code; the labels are words of no meaning.
    uses = [("z", "m", i, f"id{i}", "101", 101, 3, label, "eng") for i, label in enumerate(["b", "b", "a", "a", "c", None])]
    table = spark.createDataFrame(uses, "archive string, member string, line_no long, id string, code_text string, uka_code int, uka_code_level int, label string, language_code string")
    assert rows(classification_dimension(table)) == [("101", 101, 3, "1", "a", None, 6)]
