"""Token files: the ids of a tokenised corpus in a compact byte-aligned code.

Ids are ranked by frequency over the whole corpus, so common tokens get small
numbers. A number takes one to four bytes. The lengths, two bits each, stand in
control bytes of their own, apart from the data bytes, so a reader finds every
number's place from a table of 256 entries without a loop over numbers.

A folder of token files holds three Parquet tables:
  tokens  per document: part, doc_id, start (in its part), n_tokens, control, data
  parts   per part: the number of ids before it
  ranks   per rank: the token id
Parts, and the documents within them, are in ascending order of doc_id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

# For each control byte the lengths of its four numbers; the lowest bits come first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
# Words that each Python worker remembers, in about 200 MB.
CACHED_WORDS = 1_000_000
# Bytes of text whose distinct words are looked up together; whole texts are tokenised in smaller batches.
TEXT_BYTES = 1 << 23
# Punctuation that is parted from the word before it.
MARKS = tuple(b"%c" % c for c in b".,;:!?%$&*#")


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros((len(numbers) + 3) // 4 * 4, np.uint8)
    codes[:len(numbers)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` numbers that `encode_numbers` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths)
    found = np.zeros((count, 4), np.uint8)
    found[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)[:ends[-1] if count else 0]
    return found.view("<u4").reshape(-1)


@lru_cache(maxsize=1)
def _encoder(spec: str, by_word: bool, width: int):
    """A function from the UTF-8 bytes of texts to their ids as little-endian bytes."""
    from tokenizers import Tokenizer

    # Each task has one core; threads of the tokenizer's own would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(spec)
    kind = f"<u{width}"
    known: dict[bytes, bytes] = {}
    suffix = json.loads(spec)["model"].get("end_of_word_suffix")
    ends_word = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, bool)
    if suffix:
        ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def tokenized(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, kind).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def tokenized_words(words: list[str]) -> list[bytes]:
        """The ids of words of letters alone. They are tokenised as one text, which is
        faster, and parted after each id that ends a word."""
        (ids,) = tokenized([" ".join(words)])
        ends = ((np.flatnonzero(ends_word[np.frombuffer(ids, kind)]) + 1) * width).tolist()
        if len(ends) != len(words):  # a tokenizer that doesn't mark ends, or parts some word
            return tokenized(words)
        return [ids[i:j] for i, j in zip([0, *ends], ends, strict=False)]

    def encode(texts: pa.Array | list[bytes]) -> list[bytes]:
        texts = pa.array(texts, pa.string())
        if not by_word:
            return tokenized(texts.to_pylist())
        # Words come in lower case, but for texts that may hold a special token or a letter that joins the mark after it.
        texts = pc.if_else(pc.match_substring_regex(texts, r"<|[A-Z]\pM"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        places = split.values.dictionary_encode()
        words = places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(known) > CACHED_WORDS:
            known.clear()
        unseen = {*words}.difference(known)
        parted = {w: _pieces(w) for w in unseen if w.endswith(MARKS)}
        unseen.difference_update(parted)
        unseen.update(set(chain.from_iterable(parted.values())).difference(known))
        new = [w.decode() for w in unseen]
        for some, run in (([w for w in new if w.isalpha()], tokenized_words), ([w for w in new if not w.isalpha()], tokenized)):
            for i in range(0, len(some), 20_000):  # the tokenizer takes much memory for long texts
                few = some[i:i + 20_000]
                known.update(zip(map(str.encode, few), run(few), strict=True))
        known.update([(w, known[stem] + known[marks]) for w, (stem, marks) in parted.items()])
        # The ids of all words in their order lie in one buffer, which is cut at the ends of texts.
        found = pa.array(map(known.__getitem__, words), pa.large_binary()).take(places.indices)
        _, ends, data = found.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[i:j].to_pybytes() for i, j in pairwise(cuts)]

    return encode


def _pieces(word: bytes) -> tuple[bytes, bytes]:
    """A word and the punctuation after it, which are tokenised apart.
    A word that may hold a special token is left whole, and so is one that ends in
    anything but a digit or a letter of a European script."""
    stem = word.rstrip(b"".join(MARKS))
    if b"<" in word:
        return word, b""
    if not stem[-1:].isalnum():
        last = stem[-2:].decode(errors="ignore")[-1:] if stem[-1:] > b"\x7f" else ""
        if not (last.lower().isalpha() and "\xbf" < last < "\u0530"):  # some letter turns into a letter and a mark
            return word, b""
    return stem, word[len(stem):]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text, append `end_id` to each and write token files
    to the new folder `path`.

    Null texts count as empty and hold the end id alone. Null ids come first;
    rows of one id are ordered by their text. `by_word` tokenises each distinct
    word once and remembers it; it is right for tokenizers that take text in
    lower case and split it at white space and between letters and punctuation.
    Special tokens are not added.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1)
    width = 2 if vocabulary <= 1 << 16 else 4
    end = np.array([end_id], f"<u{width}").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(spec, by_word, width)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // (TEXT_BYTES if by_word else TEXT_BYTES >> 3), prepend=-1)).tolist()
            for i, j in pairwise([*cuts, batch.num_rows]):
                some = batch.slice(i, j - i)
                ids = [x + end for x in encode(some.column(2))]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(ids, pa.binary())], ["id", "text_key", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                total += np.bincount(np.frombuffer(b"".join(some.column(0).to_pylist()), f"<u{width}"), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["token", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.coalesce(text_col, F.lit("")).alias("text"))
    tokens = stored(texts.mapInArrow(tokenize, f"id {kind}, text_key long, ids binary"))

    # At most one row per entry of the vocabulary.
    counts = tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))
    by_rank = np.array([r.token for r in counts.orderBy(F.desc("n"), "token").collect()], np.int64)
    rank_of = np.zeros(vocabulary, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = [len(x.as_buffer()) // width for x in batch.column(1)]
            packed = [encode_numbers(rank_of[np.frombuffer(x.as_buffer(), f"<u{width}")]) for x in batch.column(1)]
            starts = start + np.r_[0, np.cumsum(sizes)].astype(np.int64)
            start = int(starts[-1])
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(sizes), pa.int32()), batch.column(0), pa.array(starts[:-1]), pa.array(sizes, pa.int64()),
                pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "control", "data"])

    ordered = tokens.repartitionByRange("id", "text_key").sortWithinPartitions("id", "text_key").select("id", "ids")
    ordered.mapInArrow(pack, f"part int, doc_id {kind}, start long, n_tokens long, control binary, data binary").write.option(
        "compression", "zstd").parquet(f"{path}/tokens")
    spark = docs.sparkSession
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", before.alias("before")).write.parquet(f"{path}/parts")
    spark.createDataFrame([(i, int(t)) for i, t in enumerate(by_rank)], "rank int, token int").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens,
    and ids, its token ids as little-endian unsigned 32-bit integers."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    token_of = np.array([r.token for r in ranks], "<u4")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [token_of[decode_numbers(c.as_buffer(), d.as_buffer(), n)].tobytes() for n, c, d in zip(
                    some.column(3).to_pylist(), some.column(4), some.column(5), strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns[:4], pa.array(ids, pa.binary())], ["part", "doc_id", "start", "n_tokens", "ids"])

    tokens = spark.read.parquet(f"{path}/tokens").select("part", "doc_id", "start", "n_tokens", "control", "data")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    # One row per part, of which there are as many as shuffle partitions.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return tokens.mapInArrow(unpack, f"part int, doc_id {kind}, start long, n_tokens long, ids binary").join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
