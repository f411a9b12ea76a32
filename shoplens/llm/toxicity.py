"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where. Each sentence gets a
probability from its words, and a document is toxic unless all its sentences are
clean (noisy-or). Fitting document labels this way teaches the model which
sentences offend, so it can point them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from shoplens.llm.sampling import labelled_sample
from shoplens.llm.wordhash import hash_spans, text_bytes, word_spans

# Words hold letters, digits and all non-ASCII bytes.
IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


PREFIXES = (None, 4, 5, 6)  # a word's features: itself and its first bytes


@dataclass
class SentenceModel:
    """For each kind of feature, hashes in order with the weight of each; and the
    bias of a sentence."""

    features: list[np.ndarray]
    weights: list[np.ndarray]
    bias: float


@dataclass
class Sentences:
    """The words of a batch by sentence, and its sentences by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    first: np.ndarray

    def features(self, prefix: int | None) -> np.ndarray:
        """A hash for each word, or for its first bytes if it is longer (else 0)."""
        if prefix is None:
            return hash_spans(self.data, self.starts, self.ends)
        found = np.zeros(len(self.starts), np.uint64)
        long = self.ends - self.starts > prefix
        found[long] = hash_spans(self.data, self.starts[long], self.starts[long] + prefix)
        return found


def split_sentences(texts: pa.Array) -> Sentences:
    """Sentences end with . ! ? or a new line; those without a word are left out."""
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds, IN_WORD)
    number = np.searchsorted(np.flatnonzero(ENDS_SENTENCE[data]), starts)
    opens = np.ones(len(starts), bool)
    opens[1:] = number[1:] != number[:-1]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    first_word = np.r_[np.flatnonzero(opens), len(starts)]
    return Sentences(data, starts, ends, first_word, np.searchsorted(first_word[:-1], first))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values from each entry of `first` up to the next."""
    return np.diff(np.r_[0.0, np.cumsum(values, dtype=np.float64)][first])


def score_sentences(model: SentenceModel, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each text and of each sentence."""
    total = np.zeros(len(found.starts))
    for prefix, known, weights in zip(PREFIXES, model.features, model.weights, strict=True):
        if len(known):
            own = found.features(prefix)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            total += np.where(known[at] == own, weights[at], 0.0)
    clean = -np.logaddexp(0, _sums(total, found.first_word) + model.bias)  # log probability of a clean sentence
    return np.clip(-np.expm1(_sums(clean, found.first)), 0, 1), -np.expm1(clean)


def train_sentences(texts: list[str], toxic: np.ndarray, weight: np.ndarray, min_texts: int = 5, lift: float = 2.0,
                    penalty: float = 0.01, steps: int = 300) -> SentenceModel:
    """Fit feature weights and bias to document labels by Adam on the noisy-or
    likelihood. Features count that at least `min_texts` texts have, and toxic
    texts at least `lift` times as often as clean ones."""
    found = split_sentences(pa.array(texts, pa.large_string()))
    text_of = np.repeat(np.arange(len(texts)), np.diff(found.first))
    sentence_of = np.repeat(np.arange(len(text_of)), np.diff(found.first_word))
    count = np.maximum(np.bincount(toxic, minlength=2), 1)
    features, index, place, size = [], [], [], 0
    for prefix in PREFIXES:
        own, number = np.unique(found.features(prefix), return_inverse=True)
        pairs = np.unique(number * len(texts) + text_of[sentence_of]) if len(own) else np.zeros(0, np.int64)
        marks = toxic[pairs % max(len(texts), 1)]
        bad, good = (np.bincount(pairs[marks == k] // max(len(texts), 1), minlength=len(own)) for k in (1, 0))
        kept = (own != 0) & (bad + good >= min_texts) & (bad / count[1] >= lift * (good + 1) / count[0])
        used = kept[number]
        features.append(own[kept])
        index.append((np.cumsum(kept) - 1)[number[used]] + size)
        place.append(sentence_of[used])
        size += int(kept.sum())
    index, place = np.concatenate(index), np.concatenate(place)
    weights, bias = np.zeros(size), np.array([-8.0])
    if size and len(set(toxic.tolist())) == 2:
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, bias)]
        share = weight / weight.sum()
        for step in range(1, steps + 1):
            logits = np.bincount(place, weights[index], minlength=len(text_of)) + bias
            clean = np.bincount(text_of, -np.logaddexp(0, logits), minlength=len(texts))
            # Slope of the loss by a sentence's logit, over its probability:
            # 1 for clean texts, minus the odds of a clean text for toxic ones.
            slope = np.where(toxic == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0) * share
            grad = slope[text_of] * np.exp(-np.logaddexp(0, -logits))
            grads = np.bincount(index, grad[place], minlength=size) + penalty * weights / len(texts), grad.sum(keepdims=True)
            for p, g, (m, v) in zip((weights, bias), grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-10)
    return SentenceModel(features, np.split(weights, np.cumsum([len(f) for f in features])[:-1]), float(bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_label: int = 2000) -> SentenceModel:
    """Train on at most `per_label` documents of each label among the documents
    where `learn` is true, weighted to their share of all labelled ones."""
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    texts = docs.where(learn & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    # Labels meet the keys of texts; whole texts are fetched for the sample only.
    sample = labelled_sample(texts.select("id", F.col("key").cast("string").alias("text")).join(marks, "id"), per_label)
    sample["key"] = sample["text"].astype("int64")
    keys = texts.sparkSession.createDataFrame([(int(key),) for key in sample["key"].unique()], "key long")
    drawn = texts.join(F.broadcast(keys), "key").groupBy("key").agg(F.first("text").alias("text")).toPandas()
    sample["text"] = sample["key"].map(dict(zip(drawn["key"], drawn["text"], strict=True)))
    return train_sentences(sample["text"].tolist(), sample["label"].to_numpy(np.int64), sample["weight"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text", score_col: str = "score",
                   sentences_col: str = "toxic_sentences", threshold: float = 0.5) -> DataFrame:
    """`docs` with the probability that each whole text is toxic, and its
    sentences that are toxic on their own. Null and empty texts score 0. Columns
    of these names are replaced."""
    kept = docs.drop(score_col, sentences_col)
    at = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = split_sentences(some.column(at))
                totals, each = score_sentences(model, found)
                data = found.data
                marked: list[list[str]] = [[] for _ in totals]
                for k in np.flatnonzero(each >= threshold):
                    text = int(np.searchsorted(found.first, k, "right")) - 1
                    marked[text].append(data[found.starts[found.first_word[k]]:found.ends[found.first_word[k + 1] - 1]].tobytes().decode())
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(totals), pa.array(marked, pa.list_(pa.string()))],
                                                 [*some.schema.names, score_col, sentences_col])

    schema = StructType([*kept.schema.fields, StructField(score_col, DoubleType()), StructField(sentences_col, ArrayType(StringType()))])
    return kept.mapInArrow(score, schema)
