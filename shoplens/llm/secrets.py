"""Secrets in texts: known forms, and strings near sensitive words that don't compress.

An identifier, path or phrase is made of pieces that occur elsewhere, so a
compressor that knows common identifiers and the text around it spends few bytes on
it. A random key costs about a byte a character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import stored

# Known forms: the pattern, and the group that must have so many characters.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
NOVEL = "novel"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9])(?:.*?[A-Za-z]){3}")  # dates have a letter or two
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|credential|auth|bearer|private|signature", re.I | re.A)

# Words that program identifiers are commonly made of.
IDENTIFIER_WORDS = """access account action active address admin agent api application archive array async attribute auth base batch
binary block body buffer build bytes cache callback change channel check class client code column command commit common config
connection content context control cookie count create credential current custom data database date debug default delete device
directory domain element email enable encoding error event example expiry export factory field file filter format function global
group handler hash header host image import index input instance interface internal item key language length level library limit
list local log login manager map member message method mode model module name network node number object option order output
package page parameter parent parse password path pattern payload port prefix private process product profile project property
protocol provider proxy public query queue random record region register remote replace report request resource response result
role root route sample schema script search secret section security select server service session setting signature source start
state status storage stream string system table target task template test text thread time token type update upload url user
valid value variable version view widget window worker write""".split()


def identifier_dictionary(docs: DataFrame, words: int = 20_000, size: int = 32_768) -> bytes:
    """A compression dictionary of `size` bytes, trained on identifiers: pairs of
    common ones, and the `words` letter sequences that occur in most documents."""
    found = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}"), F.lit(0))))
    counted = stored(docs.select(found.alias("word")).groupBy("word").count().withColumn("level", F.floor(F.log2("count"))))
    # Only words of the levels that hold the commonest ones are ranked.
    enough, least = 0, 0
    for level, n in counted.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 63 rows
        enough, least = enough + n, level
        if enough >= words:
            break
    ranked = counted.where(F.col("level") >= least).orderBy(F.desc("count"), "word").limit(words)
    known = [row.word for row in ranked.collect()]
    samples = [f"{a}_{b} {a}{b.title()} {a}-{b} {a}.{b} {a}_{b}".encode() + f" {a}_{b}".upper().encode()
               for a, b in product(IDENTIFIER_WORDS, IDENTIFIER_WORDS[::8])]
    samples += [" ".join(known[i:i + 8]).encode() for i in range(0, len(known), 8)]
    return zstandard.train_dictionary(size, samples, level=3).as_bytes()


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the known forms in a text."""
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in FORMS.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def novel_spans(text: str, compressor: zstandard.ZstdCompressor, taken: list[tuple[int, int, str]], novelty: float,
                before: int = 64, around: int = 200) -> list[tuple[int, int, str]]:
    """Strings that mix digits with three or more letters, follow a sensitive word within `before`
    characters, overlap no span of `taken` and cost at least `novelty` bytes a
    character on top of the `around` characters on either side."""
    found = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not MIXED.search(m[0]) or not SENSITIVE.search(text, max(0, start - before), start) or any(a < end and start < b for a, b, _ in taken):
            continue
        nearby = (text[end:end + around] + "\n" + text[max(0, start - around):start]).encode()
        cost = len(compressor.compress(nearby + m[0].encode())) - len(compressor.compress(nearby))
        if cost >= novelty * len(m[0]):
            found.append((start, end, NOVEL))
    return found


def find_secrets(docs: DataFrame, dictionary: bytes, novelty: float = 0.85) -> DataFrame:
    """The secrets of every document: doc_id and spans, each with its kind, start
    and end (code points, end exclusive), by start, then kind.

    Kinds are `assign` (a value of 8 or more characters given to a password, secret,
    token or API key), `access` (cloud access keys), `hex` (32 or more hexadecimal
    digits) and `novel` (strings near sensitive words that `dictionary` and the
    surrounding text don't help to compress). Spans of different known kinds may
    overlap; novel ones overlap none. Null and empty texts have no spans. Each row
    gives one row; columns other than doc_id and text are ignored.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    order = [*FORMS, NOVEL]
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False)
        for batch in batches:
            spans = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                spans.append([{"kind": k, "start": a, "end": b} for a, b, k in
                              sorted(known + novel_spans(text, compressor, known, novelty), key=lambda s: (s[0], order.index(s[2])))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(struct))], ["doc_id", "spans"])

    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
