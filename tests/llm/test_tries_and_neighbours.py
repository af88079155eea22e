"""The conversation trie, SimHash groups and hard negatives against plain-Python versions, on rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from biblio_spark.llm.conversation_trie import conversation_trie
from biblio_spark.llm.hard_negatives import mine_hard_negatives
from biblio_spark.llm.simhash_join import BITS, GrayIndex, gray_rank, linked_prints, simhash_groups, split_free_bits, upper_nodes
from tests.llm.models import chained, hard_negatives, prefix_trie, simhash_bits

TURN = "conv_id long, turn long, role string, text string, depth string, start int"


def said(spark, conversations):
    """Turn rows, shuffled, with extra columns whose names the operator uses itself."""
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURN)


def test_trie_of_short_long_and_turnless_conversations(spark):
    rng = random.Random(2)
    base = [("user" if i % 2 else "assistant", " ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(5)))) for i in range(40)]
    conversations = {c: base[: rng.choice([1, 2, 7, 8, 9, 16, 17, 25, 40])] for c in rng.sample(range(1000), 60)}
    for c in list(conversations)[::3]:  # leave the common path somewhere
        turns = conversations[c] = list(conversations[c])
        turns[rng.randrange(len(turns)) :] = [("user", rng.choice("ab"))] * rng.randrange(4)
    turnless = [c for c, turns in conversations.items() if not turns]
    assert turnless
    members = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert Counter(map(tuple, conversation_trie(said(spark, conversations), members).collect())) == prefix_trie(conversations)
    without = {c: turns for c, turns in conversations.items() if turns}
    assert Counter(map(tuple, conversation_trie(said(spark, conversations)).collect())) == prefix_trie(without)


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "assistant", "b c"), (2, None, "", ""), (2, 5, "assistant", "b c"), (2, 5, "assistant", "b c")]
    rows += [(None, 1, "user", "a"), (-3, 0, "", ""), (4, 0, "us", "era"), (5, 0, "user", "a")]
    expected = {
        1: [("", ""), ("assistant", "b c"), ("user", "a")], 2: [("", ""), ("assistant", "b c"), ("assistant", "b c")],
        -3: [("", "")], 4: [("us", "era")], 5: [("user", "a")],
    }
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert Counter(map(tuple, conversation_trie(turns).collect())) == prefix_trie(expected)
    assert conversation_trie(turns.where("false")).isEmpty()


def flipped(rng, base, n):
    return base ^ sum(1 << b for b in rng.sample(range(BITS), n))


@pytest.mark.parametrize("crowd", [20_000, 5])
@pytest.mark.parametrize("max_apart", [0, 2, 3])
def test_all_near_fingerprints_are_linked(spark, crowd, max_apart):
    rng = random.Random(3)
    bases = [rng.getrandbits(BITS) for _ in range(12)] + [0, (1 << BITS) - 1]
    prints = {flipped(rng, b, rng.randrange(7)) for b in bases for _ in range(25)} | {flipped(rng, bases[0], n) for n in (1, 2) for _ in range(150)}
    table = spark.createDataFrame([(p - (1 << BITS) if p >> 63 else p,) for p in sorted(prints)], "simhash long")
    links = [(r.a % (1 << BITS), r.b % (1 << BITS)) for r in linked_prints(upper_nodes(table, max_apart, crowd), max_apart).collect()]
    assert all(a != b for a, b in links)
    joined = {p: p for p in prints}
    for a, b in links * len(bases):  # repeated, as links come in any order
        joined[a] = joined[b] = min(joined[a], joined[b])
    while (deeper := {p: joined[joined[p]] for p in joined}) != joined:
        joined = deeper
    expected = chained({p: p for p in sorted(prints)}, max_apart)
    groups = Counter(expected.values())
    assert all(expected[a] == expected[b] for a, b in links)
    assert len({frozenset((a, b)) for a, b in links}) >= len(prints) - len(groups)
    assert {p: expected[q] for p, q in joined.items()} == expected


def test_free_bits_are_split_without_overlap():
    parts = split_free_bits(0, 3)
    assert sum(parts) == (1 << BITS) - 1
    finer = split_free_bits(parts[0], 3)
    assert finer[0] & finer[1] == parts[0] and finer[0] | finer[1] | finer[2] == (1 << BITS) - 1


def test_whole_nodes_leave_a_search_at_once():
    """Two clusters far apart: a node with one of them is never opened for a member of the other."""
    prints = np.array(sorted(range(64)) + [((1 << 40) - 1) << 20 ^ i for i in range(64)], np.uint64)
    prints = prints[np.argsort(gray_rank(prints))]
    index = GrayIndex(np.zeros(len(prints), int), prints)
    pairs = {frozenset((int(prints[a]), int(prints[b]))) for x, y in index.pairs(2) for a, b in zip(x, y, strict=True)}
    assert pairs == {frozenset((int(p), int(q))) for p in prints for q in prints if p < q and int(p ^ q).bit_count() <= 2}
    assert max(len(level[0]) for level in index.levels[1:]) == 16
    assert sorted(gray_rank(np.array([0, 1, 3, 2, 6, 7, 5, 4], np.uint64)).tolist()) == list(range(8))


def test_simhash_groups_of_texts(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [" ".join(base[:i] + ["NEW"] + base[i:]) for i in range(0, 400, 25)] + [" ".join(base), " ".join(base).upper(), None, "", " \t", "a", "A  b", "a b c", "naïve ß 三"]
    docs = spark.createDataFrame([(i + 3, t, "x", 7) for i, t in enumerate(texts)] + [(None, None, "x", 7), (None, "one more", "x", 7)], "doc_id long, text string, id string, simhash int")
    prints = {i + 3: simhash_bits(t, 3) for i, t in enumerate(texts)}
    groups = chained(prints, 2)
    rows = simhash_groups(docs).collect()
    assert {r.id: (r.simhash % (1 << BITS), r.component_id) for r in rows if r.id is not None} == {i: (prints[i], groups[i]) for i in prints}
    assert len(rows) == len(texts) + 2 and {r.component_id for r in rows if r.id is None} == {groups[len(texts) - 4], None}
    assert simhash_groups(docs.where("false")).isEmpty()


@pytest.mark.parametrize("block_items", [8192, 40])
def test_hard_negatives(spark, block_items):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    items = {i: (rng.randrange(4), [x + rng.gauss(0, 0.6) for x in rng.choice(centres)]) for i in range(300)}
    items |= {300 + i: (i % 3, items[i % 2][1]) for i in range(30)}  # ties
    items |= {400: (8, [0.0] * 20), 410: (9, items[0][1]), 420: (1, items[0][1])}  # a zero vector; labels of one item
    rows = [(i, v, label) for i, (label, v) in items.items()] + [(420, [9.0] * 20, 3)]  # one id twice: the smaller label counts
    odd = [(500, None, 1), (510, [float("nan")] * 20, 1), (520, [None] + [1.0] * 19, 1), (530, [float("inf")] * 20, 1), (540, [1.0] * 20, None), (None, [1.0] * 20, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x")).withColumn("block", F.lit(1))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=3, percent=70, scale=64, block_items=block_items)
    assert Counter(map(tuple, found.collect())) == hard_negatives(items, [i for i in items if i % 10 == 0], 4, 3, 70, 64)
    assert mine_hard_negatives(vectors.where("false"), F.lit(True)).isEmpty()


def test_short_vectors_end_in_zeros(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [3.0], 1), (2, [2.5, 0.0, 9.0], 2), (3, [], 2)], "vec_id long, embedding array<float>, label int")
    found = mine_hard_negatives(vectors, F.col("vec_id") == 0, scale=2)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 12, 10)]
