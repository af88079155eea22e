"""The refreshed article table against a full extraction, and the change report against plain sets."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from biblio_spark.plans import extraction, inputs
from biblio_spark.plans.releases import read_release, refresh_articles
from biblio_spark.sources.articles_store import read_checked
from tests import brute_force as B
from tests.conftest import rows


def full_extraction(spark, lines, dimension, out):
    extraction.extract_to(spark, lines, dimension, f"{out}/articles", f"{out}/quarantine")
    return rows(read_checked(spark, f"{out}/articles")), rows(spark.read.parquet(f"{out}/quarantine"))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_refresh_equals_full_extraction(spark, data_root, tmp_path, table):
    base, store = f"{data_root}/{table}", str(tmp_path / "store")
    lines, dimension = inputs.lines(spark, base), inputs.language_dim(spark, base)
    versions = [defaultdict(set), defaultdict(set)]
    for (_, _, line_no), value, m in B.ok_records(duckdb.sql(f"select archive, member, line_no, value from '{base}/dump_lines.parquet'").fetchall()):
        for side, rest in enumerate([(1, 2), (0, 2)]):
            if line_no % 3 in rest:
                versions[side][B.txt(m["@id"])].add(value)

    def expected(old, new):
        for i in {*old, *new}:
            change = "added" if i not in old else "removed" if i not in new else "unchanged" if old[i] == new[i] else "changed"
            yield i, change, len(old.get(i, ())), len(new.get(i, ()))

    first = refresh_articles(spark, lines.where("line_no % 3 IN (1, 2)"), dimension, store)
    assert Counter(rows(first)) == Counter(expected({}, versions[0]))
    release = lines.where("line_no % 3 IN (0, 2)")
    second = rows(refresh_articles(spark, release, dimension, store))
    assert Counter(second) == Counter(expected(*versions)) and {r[1] for r in second} >= {"added", "removed", "unchanged"}
    articles, quarantine = full_extraction(spark, release, dimension, tmp_path)
    assert Counter(map(repr, rows(read_release(spark, store)))) == Counter(map(repr, articles))
    assert Counter(rows(read_release(spark, store, "quarantine"))) == Counter(quarantine)

    written = sorted(os.listdir(f"{store}/articles"))
    again = rows(refresh_articles(spark, release, dimension, store))
    assert {r[1] for r in again} == {"unchanged"} and len(again) == len(versions[1])
    assert sorted(os.listdir(f"{store}/articles")) == written


def test_refresh_touches_changed_members_only(spark, tmp_path):
    """Made-up lines of a few members, one of which changes, one of which goes."""
    store = str(tmp_path / "store")

    def release(*lines):
        return spark.createDataFrame([("z", m, n, v) for m, n, v in lines], "archive string, member string, line_no long, value string")

    def line(i, title="t"):
        return f'{{"master": {{"@id": "{i}", "instanceOf": {{"hasTitle": [{{"mainTitle": "{title}"}}], "language": [{{"code": "eng"}}]}}}}}}'

    dimension = spark.createDataFrame([("eng", "Q1", "English")], "code string, qid string, item_label string")
    old = [("a", 1, line("x")), ("a", 2, "bad"), ("b", 1, line("y")), ("b", 2, line("y")), ("c", 1, line("z"))]
    refresh_articles(spark, release(*old), dimension, store)
    before = {r.member: r.version for r in spark.read.parquet(f"{store}/articles").select("member", "version").distinct().collect()}
    new = [*old[:2], ("b", 1, line("y", "new")), ("b", 2, line("y")), ("b", 3, "bad")]
    report = rows(refresh_articles(spark, release(*new), dimension, store))
    assert sorted(report) == [("x", "unchanged", 1, 1), ("y", "changed", 1, 2), ("z", "removed", 1, 0)]
    stored = read_release(spark, store)
    assert sorted(rows(stored, ["member", "line_no", "first_title"])) == [("a", 1, "t"), ("b", 1, "new"), ("b", 2, "t")]
    assert sorted(rows(read_release(spark, store, "quarantine"))) == [("z", "a", 2, "malformed_json", "bad"), ("z", "b", 3, "malformed_json", "bad")]
    versions = {(r.member, r.version) for r in spark.read.parquet(f"{store}/articles").select("member", "version").distinct().collect()}
    assert {v for m, v in versions if m == "a"} == {before["a"]} and len({v for m, v in versions if m == "b"}) == 2

    renamed = dimension.replace("English", "english", "item_label")
    assert {r[1] for r in rows(refresh_articles(spark, release(*new), renamed, store))} == {"unchanged"}
    assert {r[0] for r in rows(read_release(spark, store), ["language_labels"])} == {("english",)}
    assert {r[1] for r in rows(refresh_articles(spark, release(*new).where("false"), dimension, store))} == {"removed"}
    assert read_release(spark, store).isEmpty()
    with pytest.raises(ValueError, match="buckets"):
        refresh_articles(spark, release(*new), dimension, store, buckets=7)
