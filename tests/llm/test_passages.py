"""Repeated passages: both dedup operators against step-by-step versions."""

import random
from collections import Counter

import pytest

from ledgerwatch.llm import substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, anchor string, start int"


def corpus(seed: int) -> list[tuple]:
    """Made-up texts with shared passages, edited copies, runs of one letter and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 30))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "edit"
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[3], texts[3], "", None, "a " * 90, "a " * 50, "zzz" * 100, " x y" * 30]
    return [(i, t, "x", 1) for i, t in enumerate(texts)]


def covered(n: int, starts: list[int], length: int) -> list[bool]:
    out = [False] * n
    for s in starts:
        out[s:s + length] = [True] * length
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_of_earlier_documents(spark, seed):
    rows, length = corpus(seed), 8
    first = {}
    words = {i: [w.decode() for w in (t or "").encode().split()] for i, t, *_ in rows}
    for i, w in words.items():
        for s in range(len(w) - length + 1):
            first.setdefault(tuple(w[s:s + length]), i)
    got = {r.doc_id: r for r in substring_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA), length, 3).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = covered(len(w), [s for s in range(len(w) - length + 1) if first[tuple(w[s:s + length])] < i], length)
        assert got[i].kept_text == " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_found_elsewhere(spark, seed):
    rows, length = corpus(seed), 20
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[s:s + length] for b in raw.values() for s in range(len(b) - length + 1))
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA), length, 7).collect()}
    assert len(got) == len(rows)
    for i, b in raw.items():
        gone = covered(len(b), [s for s in range(len(b) - length + 1) if seen[b[s:s + length]] > 1], length)
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert len(got[i].runs) == sum(g and not p for g, p in zip(gone, [False, *gone]))


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(12))
    rows = [(None, text), (5, text), (5, text), (5, "other"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed) for r in substring_dedup.without_repeats(docs, 8, 3).collect())
    assert got == [(-1, 12), (5, 0), (5, 0), (5, 0), (7, 0)]
    got = sorted((r.doc_id or -1, r.n_removed) for r in suffix_dedup.without_repeats(docs, 8, 3).collect())
    assert got == [(-1, len(text)), (5, 0), (5, len(text)), (5, len(text)), (7, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.without_repeats(docs).count() == 0
    assert suffix_dedup.without_repeats(docs).count() == 0
