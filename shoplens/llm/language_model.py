"""Score texts with a smoothed n-gram model walked as a weighted automaton.

The model counts words and pairs of neighbouring words over all training texts.
Each word seen is a state; an arc leads from it to every word that followed it,
and a failure arc, at the weight its smoothing leaves, to the root, which has an
arc for every word. A text is scored in one pass from left to right that carries
the state and adds up log probabilities.

The counts grow with the corpus, so no task holds them all. Texts are dealt into
blocks; each block sends its distinct words and pairs, as packed hashes, to the
buckets where totals are made, gets the totals back in the same order, and
builds the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import stored
from shoplens.llm.wordhash import mix, word_hashes

END = np.uint64(0x5851F42D4C957F2D)  # the hash of a text's end, which also stands before its first word
KEY_BYTES = {1: 8, 2: 5}  # of a word's hash and, within a bucket, of a pair's


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, with an end after each text, and each text's
    first token (with one more entry for the end)."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def grams(words: np.ndarray, first: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes by order: of the words, and of each word with the one before it."""
    before = np.r_[END, words[:-1]][:len(words)]
    return {1: words, 2: mix(before * np.uint64(0x9E3779B97F4A7C15) + words)}


def pack(keys: np.ndarray, order: int, bits: int) -> bytes:
    """Sorted hashes of one bucket, without the `bits` that the bucket tells for
    pairs. Kept are the steps between them, all first bytes before all second
    ones, so that the high bytes, mostly zero, compress to nothing."""
    if order == 2:
        keys = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * KEY_BYTES[2])
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES[order]].T.tobytes()


def unpack(packed: bytes, order: int) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(KEY_BYTES[order], -1)
    steps = np.zeros((raw.shape[1], 8), np.uint8)
    steps[:, :KEY_BYTES[order]] = raw.T
    return np.cumsum(steps.view("<u8").reshape(-1), dtype=np.uint64)


def bucket_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket starts in sorted hashes; their top bits name it."""
    tops = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.r_[0, np.searchsorted(keys, tops), len(keys)]


class Automaton:
    """The states and arcs that one block's texts can reach. State 0 is the
    root, state i + 1 the word i of `words`."""

    def __init__(self, words: np.ndarray, totals: np.ndarray, before: np.ndarray, word: np.ndarray, pair_totals: np.ndarray, stats: dict[str, int]):
        n, v = stats["tokens"], stats["words"]
        once, twice = stats["once"], stats["twice"]
        # Absolute discounting; what it takes from known words is the share of unknown ones.
        discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once and twice else 0.5
        known = np.where(totals > 0, (totals - discount) / max(n, 1), discount * v / n if n else 1.0)
        # The more often a word was seen, the smaller the share of followers it is still to meet.
        smoothing = 10.0 * totals ** 0.75
        self.root = np.log10(known)
        self.fail = np.r_[0.0, np.log10(np.where(totals > 0, smoothing / np.maximum(totals + smoothing, 1e-9), 1.0))]
        self.next = np.where(totals > 0, np.arange(1, len(words) + 1), 0)
        seen = np.flatnonzero((pair_totals > 0) & (totals[before] > 0))
        arcs = (before[seen] + 1) * len(words) + word[seen]
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        mass = pair_totals[seen] + smoothing[before[seen]] * known[word[seen]]
        self.weights = np.log10(mass / (totals[before[seen]] + smoothing[before[seen]]))[order]

    def walk(self, words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
        """The log10 probability of each text. All texts advance together, one
        word at a time, the longest first so that those left stay in front."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        at, left = first[:-1][order], np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1]
        state = np.full(len(order), self.next[start] if len(self.next) else 0)
        score = np.zeros(len(order))
        for step in range(int(sizes.max(initial=0))):
            active = int(left[step + 1])
            word, own = words[at[:active] + step], state[:active]
            arc = own * len(self.root) + word
            place = np.minimum(np.searchsorted(self.arcs, arc), max(len(self.arcs) - 1, 0))
            found = self.arcs[place] == arc if len(self.arcs) else np.zeros(active, bool)
            score[:active] += np.where(found, self.weights[place] if len(self.arcs) else 0.0, self.fail[own] + self.root[word])
            state[:active] = self.next[word]
        out = np.empty(len(order))
        out[order] = score
        return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16_000_000) -> DataFrame:
    """One row per document: `id_col`, n_tokens, n_known (tokens that training
    texts hold), train_tokens, base_score (unigrams with one added to each
    count) and score, the model's log10 probability of the whole text.

    The model learns from the rows where `learn` is true. A text's end counts as
    a token, so null and empty texts have one. Repeated rows count and are scored
    each. Without training texts every score is 0. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / block_bytes))))
    # The row's own hash deals rows out evenly, copies with other ids included.
    blocks = max(1, -(-size // block_bytes))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        words, first = tokens(table["text"].combine_chunks())
        learned = np.repeat(table["learn"].to_numpy(), np.diff(first))
        rows = []
        for order, keys in grams(words, first).items():
            own, number = np.unique(keys, return_inverse=True)
            n = np.bincount(number, learned, minlength=len(own)).astype("<u8")
            bounds = bucket_bounds(own, bits)
            rows += [(b, order, pack(own[i:j], order, bits), n[i:j].tobytes()) for b, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if i < j]
        bucket, order, keys, n = zip(*rows, strict=True)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()), "bucket": pa.array(bucket, pa.int32()),
                         "order": pa.array(order, pa.int32()), "keys": pa.array(keys, pa.binary()), "n": pa.array(n, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        order = table["order"][0].as_py()
        keys = [unpack(x, order) for x in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, "<u8") for x in table["n"].to_pylist()])
        own, number = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(number, counts, minlength=len(own))
        back = np.split(sums[number].astype("<u8"), np.cumsum([len(k) for k in keys])[:-1])
        stats = [(sums > 0).sum(), sums.sum(), (sums == 1).sum(), (sums == 2).sum()] if order == 1 else [0] * 4
        told = {name: pa.array([int(x)] + [0] * (len(keys) - 1), pa.int64()) for name, x in zip(("words", "tokens", "once", "twice"), stats, strict=True)}
        return pa.table({"block": table["block"], "bucket": table["bucket"], "order": table["order"], "totals": pa.array([x.tobytes() for x in back], pa.binary()), **told})

    sent = dealt.groupBy("block").applyInArrow(count, "block int, bucket int, order int, keys binary, n binary")
    totals = stored(sent.groupBy("bucket", "order").applyInArrow(
        total, "block int, bucket int, order int, totals binary, words long, tokens long, once long, twice long"))
    found = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("words", "tokens", "once", "twice")]).first().asDict()

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        words, first = tokens(rows["text"].combine_chunks())
        sums = {}
        for order in (1, 2):
            own = sorted((r for r in counts.to_pylist() if r["order"] == order), key=lambda r: r["bucket"])
            sums[order] = np.concatenate([np.frombuffer(r["totals"], "<u8") for r in own]).astype(np.float64)
        hashes = grams(words, first)
        known, word = np.unique(hashes[1], return_inverse=True)
        _, place = np.unique(hashes[2], return_index=True)
        end = int(np.searchsorted(known, END))
        before = np.r_[end, word[:-1]]
        model = Automaton(known, sums[1], before[place], word[place], sums[2], found)
        spans = np.stack([first[:-1], first[1:]], axis=1)
        held, n = sums[1][word], found["tokens"]
        base = np.log10((held + 1) / (n + found["words"] + 1))
        add = lambda x: np.array([x[i:j].sum() for i, j in spans])
        return pa.table({"id": rows["id"], "n_tokens": pa.array(np.diff(first).astype(np.int64)), "n_known": pa.array(add(held > 0).astype(np.int64)),
                         "base_score": pa.array(add(base)), "score": pa.array(model.walk(word, first, end))})

    kind = texts.schema["id"].dataType.simpleString()
    scored = dealt.select("block", "id", "text").groupBy("block").cogroup(totals.select("block", "bucket", "order", "totals").groupBy("block")).applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(found["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
