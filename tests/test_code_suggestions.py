"""Suggested classification codes against naive Bayes in plain loops."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
import regex

from biblio_spark.operators import code_suggestions as S
from biblio_spark.plans import analysis
from biblio_spark.session import checkpoint_root
from tests import brute_force as B


def expected_suggestions(articles):
    """id -> (known words, code, score) of the articles without a code; ``articles`` has id -> (words, codes)."""
    examples = [a for a in articles.values() if a[1]]
    n_code, n_word = Counter(c for _, codes in examples for c in codes), defaultdict(Counter)
    for words, codes in examples:
        for c in codes:
            n_word[c].update(words)
    vocabulary = {w for words, _ in examples for w in words}
    found = {}
    for article, (words, codes) in articles.items():
        if codes:
            continue
        known, scores = words & vocabulary, {}
        for c in n_code if known else ():
            below = n_word[c].total() + len(vocabulary)
            scores[c] = math.log(n_code[c] / len(examples)) + sum(math.log((n_word[c][w] + 1) / below) for w in known)
        best = min((c for c, s in scores.items() if s > max(scores.values()) - 1e-9), default=None)
        found[article] = (len(known), best, scores.get(best))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_codes(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"
    articles = defaultdict(lambda: (set(), set()))
    for _, _, m in B.ok_records(duckdb.sql(f"select archive, member, line_no, value from '{base}/dump_lines.parquet'").fetchall()):
        words, codes = articles[B.txt(m["@id"])]
        keywords = [s["label"] for s in B.subject_list(m) or [] if not s["uka_scheme"] and s["label"]]
        for text in [*(B.titles(m) or []), *(B.abstracts(m) or []), *keywords]:
            words |= set(regex.findall(r"\p{L}+", unicodedata.normalize("NFC", text).lower()))
        codes |= {c["code_text"][:3] for c in map(B.classify, B.inst(m).get("subject") or []) if c["uka_code_level"] in (3, 5)}
    expected = expected_suggestions(articles)
    got = {r.id: r for r in analysis.suggest_classification_codes(spark, base, str(tmp_path)).collect()}
    assert {i: (r.known_words, r.suggested_code) for i, r in got.items()} == {i: e[:2] for i, e in expected.items()}
    assert all(r.score == (None if expected[i][2] is None else pytest.approx(expected[i][2])) for i, r in got.items())
    judged = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert 0 <= judged.right <= judged.suggested <= judged.articles <= sum(bool(codes) for _, codes in articles.values())


def _articles(spark, tmp_path):
    rows = [(f"a{i}", [f"w{i % 7}", f"w{i % 5 + 7}", "all", f"only{i}"], [["101"], ["202", "303"], []][i % 3]) for i in range(60)]
    spark.createDataFrame([*rows, ("empty", [], []), ("unknown", ["other"], [])], "id string, words array<string>, codes array<string>").write.parquet(f"{tmp_path}/articles")
    return rows, spark.read.parquet(f"{tmp_path}/articles")


@pytest.mark.parametrize("sent", [S.MAX_SENT_GAINS, 12])
def test_rare_words_count_whether_they_are_sent_or_joined(spark, tmp_path, monkeypatch, sent):
    checkpoint_root(spark)
    monkeypatch.setattr(S, "MAX_SENT_GAINS", sent)
    rows, articles = _articles(spark, tmp_path)
    expected = expected_suggestions({i: (set(words), set(codes)) for i, words, codes in [*rows, ("empty", [], []), ("unknown", ["other"], [])]})
    got = {r.id: (r.known_words, r.suggested_code, r.score) for r in S.suggest_codes(articles, articles.where("size(codes) = 0")).collect()}
    assert got == {i: (n, code, score and pytest.approx(score)) for i, (n, code, score) in expected.items()}


def test_articles_are_scored_without_a_shuffle_of_their_words(spark, tmp_path):
    checkpoint_root(spark)
    _, articles = _articles(spark, tmp_path)
    plan = S.suggest_codes(articles, articles.where("size(codes) = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
