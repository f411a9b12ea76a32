"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes.
Each filter's strongest response in a window feeds a softmax over languages. The
network is trained here, in numpy, and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shoplens.llm.sampling import labelled_sample
from shoplens.llm.wordhash import text_bytes

UNKNOWN = "und"
WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    """`filters[w][k, byte, f]` is filter f's weight for a byte at place k of a
    run of w bytes; byte 0 pads a window and weighs nothing."""

    languages: list[str]
    window: int
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, after a rectifier,
        and where it was."""
        best, places = [], []
        for width, weights in self.filters.items():
            count = self.window - width + 1
            response = np.take(weights[0], windows[:, :count], axis=0)
            for k in range(1, width):
                response += np.take(weights[k], windows[:, k:k + count], axis=0)
            best.append(response.max(axis=1))
            places.append(response)
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _log_softmax(self.pooled(windows)[0] @ self.output + self.bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of `window` bytes, padded with 0 at a
    text's end, and each text's first row (with one more entry for the end)."""
    sizes = np.diff(bounds)
    rows = -(-sizes // window)
    first = np.r_[0, np.cumsum(rows)]
    out = np.zeros(first[-1] * window, np.uint8)
    out[np.repeat(first[:-1] * window - bounds[:-1], sizes) + np.arange(bounds[-1])] = data
    return out.reshape(-1, window), first


def train_network(texts: list[str], labels: list[str], weights: np.ndarray | None = None, window: int = 256,
                  filters: int = 16, steps: int = 200, batch: int = 128, seed: int = 0) -> ByteNetwork:
    """Fit a network by Adam on random windows of the texts, some of them cut
    short, so that short texts are known too. Labels are drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    owned = [np.array([i for i, x in enumerate(labels) if x == name and texts[i]]) for name in languages]
    coded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    net = ByteNetwork(languages, window, {w: rng.normal(0, 0.2, (w, 256, filters)).astype(np.float32) for w in WIDTHS},
                      rng.normal(0, 0.2, (filters * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    usable = [k for k, own in enumerate(owned) if len(own)]
    if len(usable) < 2:
        return net
    params = [*net.filters.values(), net.output, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        truth = rng.choice(usable, batch)
        windows = np.zeros((batch, window), np.uint8)
        for row, k in zip(windows, truth, strict=True):
            own = coded[rng.choice(owned[k])]
            start = rng.integers(0, max(1, len(own) - window // 2))
            part = own[start:start + (window if rng.random() < 0.6 else rng.integers(16, window))]
            row[:len(part)] = part
        pooled, responses = net.pooled(windows)
        error = np.exp(_log_softmax(pooled @ net.output + net.bias))
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = (error @ net.output.T) * (pooled > 0)
        grads = []
        for i, (width, response) in enumerate(zip(net.filters, responses, strict=True)):
            at = response.argmax(axis=1)
            own = back[:, i * filters:(i + 1) * filters]
            grad = np.zeros((width, 256, filters), np.float32)
            for k in range(width):
                np.add.at(grad[k], (windows[np.arange(batch)[:, None], at + k], np.arange(filters)[None, :]), own)
            grad[:, 0] = 0
            grads.append(grad)
        grads += [pooled.T @ error, error.sum(axis=0)]
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        for w in net.filters.values():
            w[:, 0] = 0
    return net


def fit_language_model(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = 1000) -> ByteNetwork:
    """Train on at most `per_language` documents of each language among the rows
    where `learn` is true; rows without a text or a language are left out."""
    rows = docs.where(learn).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = labelled_sample(rows, per_language)
    return train_network(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(docs: DataFrame, model: ByteNetwork, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """`docs` with the likeliest language of each whole text and its probability;
    columns of these names are replaced.

    Every window of a text counts by its length. Texts that are null or have no
    letter, and all texts if the model knows no language, are `und` with score 0.
    """
    kept = docs.drop(lang_col, score_col) if text_col not in (lang_col, score_col) else docs
    at = kept.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                names, scores = _predict(model, some.column(at))
                yield pa.RecordBatch.from_arrays([*some.columns, names, scores], [*some.schema.names, lang_col, score_col])

    schema = StructType([*kept.schema.fields, StructField(lang_col, StringType()), StructField(score_col, DoubleType())])
    return kept.mapInArrow(predict, schema)


def _predict(model: ByteNetwork, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, bounds = text_bytes(texts)
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
    total = np.zeros((len(texts), max(1, len(model.languages))))
    if known.any():
        windows, first = cut_windows(data, bounds, model.window)
        found = np.concatenate([model.log_probabilities(windows[i:i + 64]) for i in range(0, len(windows), 64)])
        filled = (windows != 0).sum(axis=1)
        sums = np.vstack([np.zeros((1, found.shape[1])), np.cumsum(found * filled[:, None], axis=0, dtype=np.float64)])
        sizes = np.maximum(np.diff(np.r_[0, np.cumsum(filled)][first]), 1)
        total = np.exp(_log_softmax((sums[first[1:]] - sums[first[:-1]]) / sizes[:, None]))
    best = total.argmax(axis=1)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
    return pa.array(names, pa.string()), pa.array(np.where(known, total.max(axis=1), 0.0))


def drop_unidentified(docs: DataFrame, model: ByteNetwork, text_col: str = "text") -> DataFrame:
    """The documents whose text is in some language the model knows."""
    lang, score = ("_".join(["found", *docs.columns, x]) for x in ("lang", "score"))
    return identify_languages(docs, model, text_col, lang, score).where(F.col(lang) != UNKNOWN).select(*docs.columns)
