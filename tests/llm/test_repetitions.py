"""Runs of repeated words against a search over all periods, on small made-up rows."""

import random

import pytest

from shoplens.llm import repetitions


def all_runs(words, periods, least):
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            smaller = any(all(words[x] == words[x + d] for x in range(i, i + size - d)) for d in range(1, q))
            if j > i and size >= max(least, periods * q) and not smaller:
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {x for start, size, q in runs for x in range(start + q, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_lyndon_lengths_follow_their_definition():
    rng = random.Random(0)
    for n in range(1, 60):
        codes = [rng.randrange(3) for _ in range(n)] if n % 2 else [i % (1 + n % 7) for i in range(n)]
        # A Lyndon word ends where the next smaller suffix starts.
        expected = [next((j for j in range(i + 1, n) if codes[j:] < codes[i:]), n) - i for i in range(n)]
        assert repetitions.lyndon_lengths(codes, max(codes) + 1) == expected


@pytest.mark.parametrize(("periods", "least"), [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_a_search_over_all_periods(periods, least):
    rng = random.Random(periods)
    for n in range(120):
        words = [rng.choice("abcd"[:1 + n % 4]) for _ in range(n % 50)]
        if n % 3:
            start, period = rng.randrange(n % 50 + 1), 1 + n % 6
            words = [words[i] if i < start + period else words[start + (i - start) % period] for i in range(len(words))]
        assert repetitions.text_runs([w.encode() for w in words], periods, least) == all_runs(words, periods, least)


def test_documents_keep_the_first_period_of_each_run(spark, prose):
    texts = [(1, "buy now " * 5 + "and more"), (2, prose(1, 3000)), (3, None), (4, ""), (5, " \t\n"), (6, "a b " * 6 + "é é é é é é é"),
             (7, prose(2, 40) + " " + (prose(3, 50) + "\n") * 9), (8, "x " * 20_000), (1, "buy now " * 5 + "and more"), (None, "no " * 9)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in texts], "doc_id long, text string, runs int, collapsed string").repartition(3)
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in repetitions.collapse_repetitions(docs).collect()}
    expected = set()
    for i, text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 20_000, 1)] if i == 8 else all_runs(words, 4, 6) if len(words) < 1000 else []
        expected.add((i, len(words), tuple(runs), without_repeats(words, runs)))
    assert got == expected
    assert repetitions.collapse_repetitions(docs).count() == len(texts)
    assert repetitions.collapse_repetitions(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two periods"):
        repetitions.collapse_repetitions(docs, periods=1)
