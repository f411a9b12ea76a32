"""Runs of repeated word sequences in texts: menus, banners and generation loops.

A run is a stretch of words that repeats one sequence over and over, as far as it
goes. Every run holds copies of a Lyndon word, its smallest rotation, under an order
of the words or under the reverse order. The first phase of Baier's suffix sorter
finds the longest Lyndon word at every place while it groups the suffixes. Where
the same one follows itself, comparing the text with itself one period on gives
the run's full extent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DONE = -1
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(codes: list[int], kinds: int) -> list[int]:
    """The length of the longest Lyndon word at each place of `codes`, numbers
    from 0 to `kinds` - 1.

    Suffixes are grouped by the word that starts them, at first a single code.
    Groups are finished from the greatest down. Each member of a finished group
    lengthens the word that ends right before it, if that one's group is still
    open, and words lengthened alike form a new group above their old one.
    """
    length = [1] * len(codes)
    before = list(range(-1, len(codes)))  # where the word that ends at a place starts
    group = [*codes, DONE]  # the last entry answers for a place with no word before it
    members: list[list[int]] = [[] for _ in range(kinds)]
    for place, code in enumerate(codes):
        members[code].append(place)
    below, above = list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    now = kinds - 1
    while now >= 0:
        ready = [place for place in members[now] if group[place] == now]
        for place in ready:
            group[place] = DONE
        longer: dict[int, int] = {}
        for place in ready:
            start = before[place]
            if group[start] != DONE:
                longer[start] = longer.get(start, 0) + 1
                length[start] += length[place]
                before[start + length[start]] = start
        fresh: dict[tuple[int, int], int] = {}
        # Words that took more copies are greater, so their groups go further up.
        for start, copies in longer.items() if len(longer) < 2 else sorted(longer.items(), key=lambda x: (-x[1], x[0])):
            old = group[start]
            new = fresh.get((old, copies))
            if new is None:
                new = fresh[old, copies] = len(members)
                members.append([])
                up = above[old]
                below.append(old)
                above.append(up)
                above[old] = below[up] = new
            members[new].append(start)
            group[start] = new
        now = below[now]
    return length


def _same(text: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from `a` on equal those from `b` on, read forwards (step 1)
    or backwards (step -1), by slices of doubling length."""
    same, width = 0, 16
    while True:
        room = min(width, len(text) - max(a, b) if step > 0 else min(a, b) + 1)
        if room <= 0:
            return same
        one, two = (text[x:x + room] if step > 0 else text[x - room + 1:x + 1][::-1] for x in (a, b))
        differ = one != two
        if differ.any():
            return same + int(differ.argmax())
        same, a, b, width = same + room, a + step * room, b + step * room, width * 2


def find_runs(codes: list[int], periods: int, least: int) -> set[tuple[int, int, int]]:
    """All (start, length, period) of runs in `codes` of at least `periods`
    periods and `least` places."""
    text, found = np.array(codes), set()
    kinds = int(text.max()) + 1
    for order in (codes, (kinds - 1 - text).tolist()):
        length = np.array(lyndon_lengths(order, kinds))
        # A run holds all but one of its periods as whole Lyndon words in a row.
        roots = np.arange(len(text))
        for copy in range(1, periods - 1):
            roots = roots[roots + (copy + 1) * length[roots] <= len(text)]
            ahead = roots + copy * length[roots]
            roots = roots[(length[ahead] == length[roots]) & (text[ahead] == text[roots])]
        reach: dict[int, int] = {}  # where the last stretch of each period ends
        for root in roots.tolist():
            period = int(length[root])
            if root + period > reach.get(period, 0):
                back = _same(text, root - 1, root + period - 1, -1)
                size = back + period + _same(text, root, root + period, 1)
                reach[period] = root - back + size
                if size >= max(least, periods * period):
                    found.add((root - back, size, period))
    return found


def text_runs(words: list[bytes], periods: int, least: int) -> list[tuple[int, int, int]]:
    """The runs of a text by start, then period. A word of a run occurs at least
    `periods` times, so rarer words part the text and each part is searched."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    often = np.flatnonzero(np.bincount(codes)[codes] >= periods) if len(codes) else codes
    found = []
    for part in np.split(often, np.flatnonzero(np.diff(often) > 1) + 1):
        if len(part) >= least:
            part_codes = np.unique(codes[part], return_inverse=True)[1]
            found += [(start + int(part[0]), size, period) for start, size, period in find_runs(part_codes.tolist(), periods, least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_repetitions(docs: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """The runs of every document and its text without their repeats: doc_id,
    n_words, runs (start, length and period in words, by start, then period) and
    collapsed, the words left, joined by single spaces.

    Words are what ASCII white space separates, compared exactly. A run has at
    least `periods` (two or more) periods and `least` words. Of each run the first
    period stays. A word in several runs goes if any of them drops it. Null and
    empty texts have no words, no runs and an empty text. Each row gives one row,
    repeated rows too; columns other than doc_id and text are ignored.
    """
    if periods < 2:
        raise ValueError("a run needs at least two periods")
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                found = text_runs(words, periods, least)
                for start, size, period in found:
                    words[start + period:start + size] = [None] * (size - period)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(w for w in words if w is not None).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(struct)), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(collapse, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")
