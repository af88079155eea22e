"""Standard identifiers and the register of organisations against plain loops."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import pytest

from biblio_spark.operators.identifiers import standard_form
from biblio_spark.operators.organisations import organisation_register, units_above
from biblio_spark.plans import registers
from tests import brute_force as B
from tests.conftest import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    lines = duckdb.sql(f"select archive, member, line_no, value from '{base}/dump_lines.parquet'").fetchall()
    return base, sorted(B.ok_records(lines), key=lambda r: r[0])


def number(digit):
    return 10 if digit == "X" else int(digit)


def standard(kind, value):
    value = value.strip()
    if kind == "DOI":
        found = re.fullmatch(r"(?:doi:|https?://(?:dx\.)?doi\.org/)?(10\.[0-9.]+/\S+)", value, re.IGNORECASE)
        return found and found[1].lower()
    if kind == "ORCID":
        found = re.fullmatch(r"(?:\S*/)?((?:[0-9]{4}-){3}[0-9]{3}[0-9X])", value.upper())
        total = 0
        for d in found[1].replace("-", "")[:-1] if found else "":
            total = (total + int(d)) * 2
        return found[1] if found and (12 - total % 11) % 11 == number(found[1][-1]) else None
    if kind == "ISSN":
        found = re.fullmatch(r"([0-9]{4})-?([0-9]{3}[0-9X])", value.upper())
        right = found and sum(number(d) * (8 - i) for i, d in enumerate(found[1] + found[2])) % 11 == 0
        return f"{found[1]}-{found[2]}" if right else None
    bare = re.sub("[- ]", "", value).upper()
    if re.fullmatch("97[89][0-9]{10}", bare):
        return bare if sum(int(d) * (1, 3)[i % 2] for i, d in enumerate(bare)) % 10 == 0 else None
    if not re.fullmatch("[0-9]{9}[0-9X]", bare) or sum(number(d) * (10 - i) for i, d in enumerate(bare)) % 11:
        return None
    body = "978" + bare[:9]
    return next(body + str(c) for c in range(10) if (c + sum(int(d) * (1, 3)[i % 2] for i, d in enumerate(body))) % 10 == 0)


def test_clean_identifiers(spark, case, tmp_path):
    base, ok = case
    entries = []
    for key, _, m in ok:
        own = [(e, ("DOI", "ISBN", "ISSN")) for e in m.get("identifiedBy") or []]
        agents = [c.get("agent") or {} for c in B.inst(m).get("contribution") or []]
        persons = [(e, ("ORCID",)) for a in agents if B.txt(a.get("@type")) == "Person" for e in a.get("identifiedBy") or []]
        for e, kinds in own + persons:
            if B.txt(e.get("@type")) in kinds and B.txt(e.get("value")) is not None:
                entries.append((key, B.txt(m["@id"]), B.txt(e["@type"]), B.txt(e["value"])))
    groups = defaultdict(list)
    for _, id_, *identifier in entries:
        groups[tuple(identifier)].append(id_)
    expected = [(*i, standard(*i), len(ids), len(set(ids))) for i, ids in groups.items()]
    assert Counter(rows(registers.clean_identifiers(spark, base, str(tmp_path)))) == Counter(expected)
    unusable = {(*key, id_, *i) for key, id_, *i in entries if standard(*i) is None}
    assert Counter(rows(spark.read.parquet(f"{tmp_path}/unusable_identifiers"))) == Counter(unusable)


# Public examples of valid identifiers, and values made up for the test by damaging them.
FORMS = [
    ("DOI", " https://DX.doi.org/10.1000/ABC(1) ", "10.1000/abc(1)"),
    ("DOI", "doi:10.1000.10/a/b ", "10.1000.10/a/b"),
    ("DOI", "10.1000/a b", None),
    ("DOI", "see 10.1000/a", None),
    ("DOI", "10.1000/", None),
    ("ISBN", "0-306-40615-2", "9780306406157"),
    ("ISBN", "978 0 306 40615 7", "9780306406157"),
    ("ISBN", "080442957x", "9780804429573"),
    ("ISBN", "978-0-306-40615-8", None),
    ("ISBN", "X306406152", None),
    ("ISSN", "2434561x", "2434-561X"),
    ("ISSN", "0378-5955", "0378-5955"),
    ("ISSN", "0378-5954", None),
    ("ISSN", "", None),
    ("ORCID", "https://orcid.org/0000-0002-1694-233x", "0000-0002-1694-233X"),
    ("ORCID", "0000-0002-1825-0097", "0000-0002-1825-0097"),
    ("ORCID", "0000-0002-1825-0098", None),
    ("ORCID", "0000000218250097", None),
    ("PMID", "123", None),
    ("ISBN", None, None),
]


def test_forms_and_check_digits(spark):
    table = spark.createDataFrame(FORMS, "kind string, value string, expected string")
    found = table.withColumn("standard", standard_form(table["kind"], table["value"]))
    assert found.where("NOT standard <=> expected").collect() == []
    assert [standard(k, v) for k, v, _ in FORMS if k != "PMID" and v is not None] == [e for k, v, e in FORMS if k != "PMID" and v is not None]


def usual(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def test_organisation_register(spark, case):
    base, ok = case
    found = defaultdict(list)
    for _, _, m in ok:
        for c in B.inst(m).get("contribution") or []:
            agent = c.get("agent") or {}
            entries = [(B._norm(agent, True, False, True, 0), None)] if B.txt(agent.get("@type")) == "Organization" else []
            for e in c.get("hasAffiliation") or []:
                above = B.direct_affiliation(e)
                entries += [(above, None), *[(B.child_affiliation(x), above["local_identifier"]) for x in e.get("hasAffiliation") or []]]
            for a, parent in entries:
                if (own := a["local_identifier"]) is not None:
                    found[own].append((B.txt(m["@id"]), a, None if parent == own else parent))
    parents = {o: usual(p for _, _, p in e) for o, e in found.items()}
    totals = defaultdict(set)
    for organisation, entries in found.items():
        at, seen = organisation, set()
        while at is not None and at not in seen:
            totals[at] |= {id_ for id_, _, _ in entries}
            seen.add(at)
            at = parents[at]
    expected = []
    for o, entries in found.items():
        names = [usual(a["name"] for _, a, _ in entries if a["language_code"] == language) for language in ("eng", "swe")]
        expected.append((o, *names, usual(a["url"] for _, a, _ in entries), parents[o], len({i for i, _, _ in entries}), len(totals[o])))
    assert Counter(rows(registers.build_organisation_register(spark, base))) == Counter(expected)


def test_units_below_count_once_and_loops_end(spark):
    # Made-up units: a chain a > b > c with an article in two of them, a loop of x, y and z, and a long chain.
    entries = [("1", "c", "b"), ("1", "b", "a"), ("2", "b", "a"), ("3", "a", None), ("4", "x", "y"), ("5", "y", "z"), ("6", "z", "x")]
    table = spark.createDataFrame(entries, "id string, local_identifier string, parent string").selectExpr(
        "id", "local_identifier", "CAST(NULL AS string) AS name", "'eng' AS language_code", "CAST(NULL AS string) AS url", "parent"
    )
    got = {r.local_identifier: (r.articles, r.articles_total) for r in organisation_register(table).collect()}
    assert got == {"a": (1, 3), "b": (2, 2), "c": (1, 1), "x": (1, 3), "y": (1, 3), "z": (1, 3)}
    chain = spark.range(40).selectExpr("CAST(id AS string) AS unit", "CAST(id + 1 AS string) AS above")
    assert units_above(chain).count() == 40 * 41 // 2
    assert organisation_register(table.where("false")).isEmpty()
