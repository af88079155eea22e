"""Each corpus operator against a plain-Python version, a round trip or held-out documents, on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re
import string
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from biblio_spark.llm.byte_bpe import Utf8Stream, decode_ids, encode_texts, read_ranks, round_trip_digests
from biblio_spark.llm.chat_format import conversation_digests, reply_examples
from biblio_spark.llm.components import connected_components
from biblio_spark.llm.fingerprints import fingerprint, likeness
from biblio_spark.llm.jaccard_join import _least_apart, _near_by_parities, _parities, near_duplicate_components
from biblio_spark.llm.packing import choose_cuts, pack_documents
from biblio_spark.llm.quality_rules import judge_quality
from biblio_spark.llm.secret_scan import all_spans, find_secrets, other_strings, redact_secrets, train_models
from biblio_spark.llm.substring_dedup import remove_repeated_passages
from biblio_spark.llm.token_counts import count_section_tokens
from biblio_spark.llm.toxicity import _counted_words, count_words, score_toxicity, train_index
from biblio_spark.llm.word_memory import SPLIT
from corpus_pipeline import drop_near_duplicates
from tests.llm.models import duplicate_groups, quality_counts, sha, without_repeats

VOCABULARY = [f"w{i}" for i in range(3000)]
# Texts that are easily mishandled: none, empty, white space only, marks, several scripts, one long run.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b \n\n c ", "\x1c x", "naïve ß 三 😀😀", "it's 12 !!", "<|endoftext|>", "x" * 5000, " " * 300, "a " * 900]


def frame(spark, texts):
    """doc_id, text, and extra columns whose names operators use themselves."""
    rows = [(i, t, "row", i * 2, "spans") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, id long, spans string")


def words(rng, n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def near_copies():
    """Groups of edited copies around a base, cut short now and then, plus exact copies."""
    rng = random.Random(3)
    texts = []
    for length, copies in ((150, 90), (40, 50), (12, 40), (3, 5), (2, 5)):
        base = words(rng, length)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8])):
                copy[rng.randrange(length)] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy[: rng.randrange(length * 4 // 5, length)] if rng.random() < 0.2 else copy))
    rng.shuffle(texts)
    return texts + ODD_TEXTS


@pytest.mark.parametrize("shard_regions", [5000, 1])
def test_passages_of_earlier_documents_go(spark, shard_regions):
    rng = random.Random(5)
    shared = [words(rng, n) for n in (9, 10, 11, 25, 60)]
    texts = [" ".join(sum([words(rng, rng.randrange(12)) + rng.choice(shared) for _ in range(rng.randrange(4))], [])) for _ in range(80)]
    texts += texts[:5] + ODD_TEXTS
    docs = frame(spark, texts)
    done = remove_repeated_passages(docs, min_words=10, shard_regions=shard_regions)
    assert done.columns == [*docs.columns, "n_words", "n_removed", "kept_sha256"]
    rows = done.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == without_repeats(list(enumerate(texts)), 10)
    assert all(r.text == texts[r.doc_id] for r in rows if not r.n_removed)
    assert all(sha(" ".join(r.text.split())) == r.kept_sha256 for r in rows if r.n_removed)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(spark, near_copies, length, percent):
    found = near_duplicate_components(frame(spark, near_copies), shingle_words=length, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == duplicate_groups(list(enumerate(near_copies)), length, percent)


@pytest.mark.parametrize("percent", [50, 60, 66])
def test_near_duplicates_of_very_different_lengths(spark, percent):
    rng = random.Random(percent)
    texts = []
    for size in range(12, 132, 2):
        text = words(rng, size)
        partner = size * percent // 100 + rng.randrange(-1, 2)  # just above or below the limit
        texts += [" ".join(text), " ".join(text[:partner])]
    found = near_duplicate_components(frame(spark, texts), shingle_words=1, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == duplicate_groups(list(enumerate(texts)), 1, percent)


def test_parities_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size, more in ((0, 3), (5, 0), (60, 80), (900, 40), (1000, 1100)):
        common, extra = rng.integers(0, 1 << 63, size, np.uint64), rng.integers(0, 1 << 63, more, np.uint64)
        a, b = (pd.Series([_parities(s)]) for s in (common, np.concatenate([common, extra])))
        assert _least_apart.func(a, b)[0] <= more


def test_only_pairs_that_may_be_linked_are_compared_in_full(spark):
    near, far = (np.arange(start, start + 100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for start in (5, 1000))
    shingles = [np.arange(100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), near, far]
    sets = spark.createDataFrame([(i, 100, bytearray(_parities(np.sort(s)))) for i, s in enumerate(shingles)], "set long, n_shingles long, parities binary")
    pairs = spark.createDataFrame([(7, 0, 1), (7, 0, 2), (7, 1, 2)], "pivot long, id long, other long")
    assert [tuple(r) for r in _near_by_parities(pairs, "id", "other", sets, 80).collect()] == [(7, 0, 1)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(7)
    texts = ODD_TEXTS + ["".join(rng.choice("  \n\taàbß'sré12三\x1c !.<|>😀the ing") for _ in range(rng.randrange(40))) for _ in range(800)]
    known = tiktoken.Encoding("test", pat_str=SPLIT.pattern, mergeable_ranks=read_ranks(path), special_tokens={})
    encoded = encode_texts(frame(spark, texts), path)
    rows = decode_ids(encoded, path).collect()
    assert [r.ids for r in rows] == [" ".join(map(str, known.encode_ordinary(t or ""))) for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    digests = round_trip_digests(frame(spark, texts), path).collect()
    assert all(d.decoded_sha256 == sha(texts[d.doc_id] or "") and d.n_tokens == len(r.ids.split()) for d, r in zip(digests, rows, strict=True))
    with open(path, "rb") as lines:
        assert base64.b64decode(next(lines).split()[0]) in read_ranks(path)


def test_characters_arriving_byte_by_byte():
    stream, text = Utf8Stream(), "aß三😀"
    assert "".join(stream.feed(bytes([b])) for b in text.encode()) + stream.close() == text


def test_packing_covers_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    texts = ODD_TEXTS + [" ".join(words(rng, rng.randrange(900))) + "." for _ in range(40)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], np.uint32) for t in texts]
    covered, sequences = [0] * len(texts), defaultdict(list)
    for r in sorted(pack_documents(frame(spark, texts), path, return_ids=True).collect(), key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.start, r.doc_tokens, r.ids) == (covered[r.doc_id], len(ids[r.doc_id]), piece.tolist())
        assert r.ids_crc32 == zlib.crc32(piece.tobytes())
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == list(map(len, ids))
    padding = 0
    for pieces in sequences.values():
        length = 0
        for offset, more in sorted(pieces):
            assert offset == length
            length += more
        assert length <= 2048
        padding += 2048 - length if length & (length - 1) else 0
    assert padding < 0.05 * sum(covered)


def test_cuts_prefer_free_positions():
    cuts = choose_cuts(np.arange(1, 33), np.zeros(32), 8)
    assert cuts == [8, 16, 24, 32]


def test_tokens_of_sections(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [*ODD_TEXTS, "one line\n two 三三 lines\nend"]
    for r in count_section_tokens(frame(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        starts = [start for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
        lines = [text.count("\n", 0, start) for start in starts]
        assert r.section_tokens == [lines.count(i) for i in range(text.count("\n") + 1)]
        assert r.n_tokens == len(starts)
    spans = frame(spark, ["one two three"]).withColumn("at", F.expr("array(named_struct('s', 0L, 'e', 7L), named_struct('s', 4L, 'e', 13L))"))
    assert count_section_tokens(spans, path, sections="at").first().section_tokens == [2, 1]


def test_chat_reads_back_what_was_said(spark):
    """The turns are made up; some imitate the template's own marks."""
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 2, "user", "<\\|<\\\\|<||\n"), (1, 3, "assistant", "b"),
        (2, 0, "assistant", None), (3, 0, "system", "only"), (4, None, None, "late"), (4, 1, "a\nb<|", ""), (4, 1, "a\nb<|", ""),
    ]
    said = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = reply_examples(said)
    assert {(r.conv_id, r.example) for r in examples.collect()} == {(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)}
    by_conversation = defaultdict(list)
    for conv, turn, role, text in turns:
        by_conversation[conv].append((turn is None, turn or 0, role or "", text or ""))
    for r in conversation_digests(examples).collect():
        own = sorted(by_conversation[r.conv_id])
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(11)
    long = words(rng, 200)
    pairs = [(" ".join(long), " ".join(long)), (" ".join(long), " ".join(long[:150] + words(rng, 50))), (" ".join(long), " ".join(words(rng, 200)))]
    pairs += [(None, ""), ("a b", "a b"), ("a a a a a a a", "a a a a a a a")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    same, edited, other, *rest = [r[0] for r in rows]
    assert same == 1 and 0.5 < edited < 0.75 and other < 0.05 and rest == [1, 1, 1]
    prints = spark.createDataFrame([(" ".join(long),)], "t string").select(fingerprint(F.col("t")).alias("f")).first().f
    assert max(np.diff([p.position for p in prints])) <= 4  # every window of four hashes has one


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(13)
    clean = ["the house of " + " and ".join("".join(rng.choice(string.ascii_lowercase) for _ in range(6)) for _ in range(60)) + "." for _ in range(40)]
    texts = [*ODD_TEXTS, *clean, "#*% $$& 12|3 <<>> " * 4 + "".join(rng.choice("#*$%&|<> ") for _ in range(900)), "same line here\n" * 30]
    rows = judge_quality(frame(spark, texts).withColumn("lang", F.lit("en"))).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == quality_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == set(range(len(ODD_TEXTS), len(ODD_TEXTS) + len(clean)))


def test_secrets(spark):
    """The credentials are random strings made up here."""
    rng = random.Random(17)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    digits = "".join(rng.choice("0123456789abcdef") for _ in range(32))
    texts = [f"x PASSWORD = '{key}' y", f"id AKIA{'Q7' * 8} ", f"see {digits}", f"alone {key}.", "password: short", "ſecret=zzzzzzzzzzzzzzzz", *ODD_TEXTS]
    texts += [" ".join("understandable" + w for w in ("characteristics", "nevertheless", "responsibilities")) for _ in range(20)]
    docs = frame(spark, texts)
    rows = find_secrets(docs).collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows[:6]] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert rows[0].spans == f"assign:2:{14 + len(key)}" and rows[3].spans == f"random:6:{6 + len(key)}"
    assert not any(r.spans for r in rows[-20:])
    redacted = redact_secrets(docs).collect()
    assert redacted[3].text == "alone [secret]." and redacted[6].text is None and redacted[-1].text == texts[-1]
    assert all_spans("", train_models(docs)) == ([], [])


def test_rule_matches_equal_a_plain_search():
    """The credentials are random strings made up here, strung together with whatever may come between them."""
    rng = random.Random(37)
    pieces = ["password", "API_key", "token", "='", ": ", "=", " ", "\n", "\x1c", "é", ".", "AKIA", "x/", *["".join(rng.choice(a) for _ in range(rng.randrange(8, 24))) for a in ("0123456789abcdef", "ABCXYZ0189", "abcXYZ019+/=-_") for _ in range(6)]]
    flat = np.zeros((67, 67))
    for _ in range(600):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        rules, spans = all_spans(text, flat)
        expected = [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        expected += [(m.start(), m.end(), "assign") for m in re.finditer(assign, text, re.ASCII) if len(m[1]) >= 12]
        assert rules == spans == sorted(expected, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))
        free = [m.span() for m in re.finditer("[A-Za-z0-9+/_=-]{12,}", text) if all(end <= m.start() or m.end() <= start for start, end, _ in rules)]
        assert [m.span() for m in other_strings(text, rules)] == free


def test_long_logs_take_linear_time():
    """A made-up log with one hash in each line."""
    rng = random.Random(41)
    lines = [f"2024-01-01 built artefact-number-{i} as {rng.getrandbits(160):040x}" for i in range(40_000)]
    began = time.process_time()
    rules, _ = all_spans("\n".join(lines), np.zeros((67, 67)))
    assert len(rules) == 40_000 and time.process_time() - began < 10


def test_short_secrets_and_secrets_in_paths(spark):
    """The credentials are random strings made up here."""
    rng = random.Random(29)

    def key(n):
        return "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))

    path = "/documentation/installation/configuration/responsibilities/characteristics/understanding/"
    keys = [key(n) for n in (13, 16, 19, 16, 24)]
    texts = [f"pwd: {k} end" for k in keys[:3]] + [f"see {path}{k} end" for k in keys[3:]] + [f"{path}{keys[3]}{path}{keys[4]}"]
    prose = "journalists questions xylophones zoological kilometres wonderful vegetables background hypothesis frequently"
    ordinary = [f"{prose} {prose.upper()} {path} 2024-01-15 1987-06-30"] * 30
    labelled = [f"password={key(40)}" for _ in range(30)]
    redacted = [r.text for r in redact_secrets(frame(spark, texts + ordinary + labelled)).orderBy("doc_id").collect()]
    assert redacted[:3] == ["pwd: [secret] end"] * 3
    assert redacted[3:6] == [f"see {path}[secret] end"] * 2 + [f"{path}[secret]{path}[secret]"]
    assert redacted[6:36] == ordinary


def test_near_duplicates_without_an_id_or_with_a_shared_one(spark):
    rng = random.Random(31)
    a, b, c, d = (" ".join(words(rng, 40)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (3, a + " more"), (9, c), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, b), (7, c), (7, d), (3, a + " more"), (None, None), (None, None)])


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(19)
    texts, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        text = words(rng, 60)
        for _ in range(3 * toxic):
            text[rng.randrange(60)] = rng.choice(["vile", "Rotten,", "HATEFUL"])  # stand-ins for insults
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    docs = frame(spark, texts + ODD_TEXTS)
    known = spark.createDataFrame(labels[:300] + [(5000, None)], "doc_id long, toxic int")
    index = train_index(docs, known)
    scored = {r.doc_id: r for r in score_toxicity(docs, index).collect()}
    assert all(scored[i].predicted == toxic for i, toxic in labels[300:])
    assert all(0 <= r.score < 0.3 for i, r in scored.items() if i >= 400) and all(labels[e][1] for e in scored[300].evidence)
    # The index finds the same neighbours as comparing with every example.
    every = dense_vectors(index, [texts[i] for i in index.ids]) @ dense_vectors(index, texts[300:]).T
    for (_, cosines), expected in zip(index.nearest([index.known(t) for t in texts[300:]]), every.T, strict=True):
        best = np.sort(expected[expected > 0])[::-1][:25]
        assert np.allclose(cosines, best, atol=1e-3)


def dense_vectors(index, texts):
    vectors = np.zeros((len(texts), len(index.numbers)))
    for i, text in enumerate(texts):
        for word, n in count_words(text).items():
            if word in index.numbers:
                vectors[i, index.numbers[word]] = (1 + np.log(n)) * index.strength[index.numbers[word]]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def test_counting_words_of_a_large_batch_takes_little_memory():
    rng = random.Random(3)
    texts = pa.array([" ".join("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(200)) for _ in range(1000)] + [None])
    tracemalloc.start()
    words, counts = _counted_words([texts])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
    assert [dict(zip(w, c, strict=True)) for w, c in zip(words.to_pylist(), counts.to_pylist(), strict=True)] == [count_words(t) for t in texts.to_pylist()]


def test_toxicity_in_a_language_with_few_examples(spark):
    """One language has many toxic examples with the same words; another has few, whose words vary in their endings."""
    rng = random.Random(23)

    def word(first=""):
        return first + "".join(rng.choice(string.ascii_lowercase) for _ in range(5))

    common, texts, labels = [word() for _ in range(300)], [], []
    for i in range(600):
        toxic, small = i % 5 == 0, i % 4 == 0
        text = [("q" if small else "") + rng.choice(common) for _ in range(40)]
        if toxic:
            text[:4] = [word("grob") for _ in range(4)] if small else ["vile", "rotten", "hateful", "foul"]  # stand-ins for insults
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    docs = frame(spark, texts)
    index = train_index(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    assert set(index.labels) == {0, 1}
    scored = {r.doc_id: r.predicted for r in score_toxicity(docs, index).collect()}
    assert all(scored[i] == toxic for i, toxic in labels[400:])


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        remove_repeated_passages(docs), near_duplicate_components(docs), pack_documents(docs, path), count_section_tokens(docs, path), find_secrets(docs),
        judge_quality(docs.withColumn("lang", F.lit(None).cast("string"))), score_toxicity(docs, train_index(docs, known)),
        round_trip_digests(docs, path.replace(".json", ".tiktoken")),
    ]
    assert all(r.isEmpty() for r in results)
