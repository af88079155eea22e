"""Plain-Python versions of the corpus operators' results."""

from __future__ import annotations

import hashlib
import math
import operator
import re
from collections import Counter

from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def without_repeats(rows, length):
    """id -> (words, removed words, digest of the kept words)."""
    docs = sorted((i, WORD.findall(t or "")) for i, t in rows)
    first, out = {}, {}
    for i, words in docs:
        for s in range(len(words) - length + 1):
            first.setdefault(tuple(words[s : s + length]), i)
    for i, words in docs:
        gone = [False] * len(words)
        for s in range(len(words) - length + 1):
            if first[tuple(words[s : s + length])] < i:
                gone[s : s + length] = [True] * length
        out[i] = (len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return out


def duplicate_groups(rows, length, percent):
    """id -> (set size, smallest id reachable by links), comparing every pair."""
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = frozenset(tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))) if words else frozenset()
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def quality_counts(text):
    """Words, word characters, symbols, repeated lines, repeated words."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def prefix_trie(conversations):
    """Nodes of the trie of ``conversations`` (id -> list of (role, text)), as rows of plain values."""
    members = {}
    for conv in sorted(conversations):
        turns = conversations[conv]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    return Counter(
        (
            found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node], leaves[node], saved[node],
            sha(",".join(str(c) for c in found if len(conversations[c]) == len(node))),
        )
        for node, found in members.items()
    )


def simhash_bits(text, length):
    words = WORD.findall((text or "").translate(LOWER))
    hashes = [xxh64_intdigest(" ".join(words[i : i + length]), 42) for i in range(max(1, len(words) - length + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def chained(prints, max_apart):
    """id -> smallest id reachable over fingerprints at most ``max_apart`` bits apart, comparing every pair."""
    groups = []
    for i, p in prints.items():
        near = [g for g in groups if any((p ^ q).bit_count() <= max_apart for q in g.values())]
        groups = [g for g in groups if g not in near] + [{i: p} | {k: v for g in near for k, v in g.items()}]
    return {i: min(g) for g in groups for i in g}


def hard_negatives(items, anchors, positives, negatives, percent, scale):
    """The rows of the search, from the scores of all pairs. ``items``: id -> (label, vector)."""
    units = {i: [math.floor(scale * x) for x in vector] for i, (_, vector) in items.items()}
    out = []
    for anchor in anchors:
        scores = sorted((-sum(map(operator.mul, units[anchor], units[i])), i) for i in items if i != anchor)
        own = [(i, -s) for s, i in scores if items[i][0] == items[anchor][0]]
        other = [(i, -s) for s, i in scores if items[i][0] != items[anchor][0]]
        for positive, top in own[:positives]:
            near = [(i, s) for i, s in other if percent * top <= 100 * s <= 100 * top]
            out += [(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(near[:negatives], 1)]
    return Counter(out)
