"""Each operator against a plain restatement of its result, on small made-up rows."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    neighbours,
    perspectives,
    sharding,
    token_files,
    toxicity,
    wordhash,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, id string"


@pytest.fixture(scope="module")
def rows(prose):
    made = [(i, prose(i, 3 + i * 13 % 70), "en", f"s{i % 4}", 0, 1, "x") for i in range(90)]
    made += [(100 + i, "Same words in each copy", "en", "s0", 0, 1, "x") for i in range(40)]
    made += [(200, None, None, None, None, None, None), (201, "", "en", "s1", 0, 1, "x"), (None, "no id here", "fr", None, 1, 2, "y"),
             (202, " \t\n", None, "", 0, 1, "x"), (203, prose(5, 6000), "en", "Ä", 0, 1, "x"), (204, "ÉTÉ 12 ???", "fr", "s2", 0, 1, "x"),
             (206, "It's (odd), isn't it?! <|endoftext|> <|ENDOFTEXT|>. e.g.: a.b, 3.5; I'LL x'... \u201cso\u201d, \u00c9t\u00e9! \u0130\u00a0a", "en", "s3", 0, 1, "x"),
             (205, "words that occur once only", "en", "s3", 0, 1, "x")]
    return [*made, made[0], made[0], made[95]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_word_and_shingle_hashes_tell_texts_apart():
    texts = ["a b c d e f", "A  b\tc d e f", None, "", "a b", "b a", "a", "a\x00", " x y z w v ", "é", "É"]
    words, first = wordhash.word_hashes(pa.array(texts))
    split = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in split]
    flat = [w for ws in split for w in ws]
    assert len(set(words.tolist())) == len(set(flat))
    assert len({(h, w) for h, w in zip(words.tolist(), flat, strict=True)}) == len(set(flat))
    found, bounds = wordhash.shingle_hashes(words, first, 5)
    assert np.diff(bounds).tolist() == [2, 2, 0, 0, 1, 1, 1, 1, 1, 1, 1]
    assert found[:2].tolist() == found[2:4].tolist() and len(set(found[4:].tolist())) == len(found) - 4


# Mixing

def test_mix_meets_targets(docs, rows):
    found = mixing.plan_mix(docs)
    assert found.columns[:7] == docs.columns
    report = found.select("doc_id", "source", "text", "mix_size", "mix_source_size", "mix_target", "mix_copies", "mix_taken").collect()
    assert len(report) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in report:
        assert r.mix_size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.mix_taken == r.mix_copies * r.mix_size
        assert 0 <= r.mix_copies <= 3
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_taken
        target[r.source] = r.mix_target
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, left = set(), dict(weight)
    while True:  # share, then pass on what full sources can't take
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(left.values())
        new = {s for s in left if weight[s] * level > 3 * sizes[s]}
        if not new:
            break
        full |= new
        left = {s: w for s, w in left.items() if s not in new}
    for s in order:
        assert target[s] == pytest.approx(3 * sizes[s] if s in full else weight[s] * level)
        # The one text of source Ä can't be divided.
        assert abs(taken[s] - target[s]) <= (sizes[s] / 2 if s == "Ä" else 2)
    assert plain(found) == plain(mixing.plan_mix(docs.repartition(7)))


def test_mixed_corpus_repeats_documents(docs, no_docs):
    copies = {r.doc_id: r.mix_copies for r in mixing.plan_mix(docs.dropDuplicates(["doc_id"])).collect()}
    mixed = mixing.mix_documents(docs.dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(copies)
    assert mixing.plan_mix(no_docs).count() == 0


def test_knapsack_is_as_near_as_any_choice():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes, counts, budget = rng.integers(1, 30, 4), rng.integers(0, 4, 4), int(rng.integers(1, 90))
        taken = mixing.nearest_fill(sizes, counts, budget)
        sums = {0}
        for s, c in zip(sizes.tolist(), counts.tolist(), strict=True):
            sums = {x + k * s for x in sums for k in range(c + 1)}
        assert (taken <= counts).all() and abs(int(taken @ sizes) - budget) == min(abs(x - budget) for x in sums)


# Nearest neighbours

def test_neighbours_are_exact_when_all_cells_are_seen(spark):
    rng = np.random.default_rng(0)
    made = rng.integers(-3, 4, (300, 6)).astype(float)
    rows = [(i, x.tolist(), 0) for i, x in enumerate(made)] + [(7, made[7].tolist(), 0), (None, made[1].tolist(), 0), (900, None, 0), (901, [0.0] * 6, 0),
            (902, [float("nan")] + [1.0] * 5, 0), (903, [None] + [1.0] * 5, 0), (904, [1.0], 0), (905, [float("inf")] + [1.0] * 5, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = plain(neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, centroids=4, block=64))
    usable = [i for i, x in enumerate(made) if x.any()]
    want = []
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-(made[i] @ made[q]), i) for i in usable if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == sorted(want, key=str)
    assert neighbours.nearest_vectors(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_neighbour_recall(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, least=0).collect()}
    data = table.toPandas().sort_values("vec_id")
    points, ids = np.stack(data.embedding.to_numpy()).astype(float), data.vec_id.to_numpy()
    scores = points[ids % 20 == 0] @ points.T
    want = {(q, ids[i]) for q, s in zip(ids[ids % 20 == 0], scores, strict=True) for i in np.argsort(-np.where(ids == q, -9, s))[:20]}
    assert len(found & want) >= 0.9 * len(want)


# Token files

def test_numbers_survive_the_code():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1] * 3, np.uint32)
    for n in range(len(numbers)):
        control, data = token_files.encode_numbers(numbers[:n])
        assert len(control) == -(-n // 4)
        assert token_files.decode_numbers(control, data, n).tolist() == numbers[:n].tolist()


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, no_docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    for by_word in (True, False):
        token_files.write_token_files(docs, f"{tmp_path}/{by_word}", file, end_id=1, by_word=by_word)
        found = sorted(token_files.read_token_files(spark, f"{tmp_path}/{by_word}").collect(), key=lambda r: r.start)
        at = 0
        for r in found:
            assert r.start == at and len(r.ids) == 4 * r.n_tokens
            at += r.n_tokens
        assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
        want = [(r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in rows]
        assert sorted(((r.doc_id, bytes(r.ids)) for r in found), key=str) == sorted(want, key=str)
    token_files.write_token_files(no_docs, f"{tmp_path}/none", file, end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_words_are_tokenised_as_in_their_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    # Made-up words: letters that change length in lower case, marks, runs of punctuation and contractions.
    texts = ["plain words, and MORE words%%%", "caf\u00e9$$$ \u0130. cafe\u0301! \u4e2d. \u03a3\u03a3*", "it's 12.5% <b> a_b x\u00bb.", "", "<|endoftext|>. \u00c9T\u00c9#"]
    whole = Tokenizer.from_str(spec)
    assert token_files._encoder(spec, True, 4)([t.encode() for t in texts]) == [
        np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert token_files._pieces("caf\u00e9$$$".encode()) == ("caf\u00e9".encode(), b"$$$")


def test_capitals_and_odd_characters_are_tokenised_as_in_their_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    # Made-up texts: capitals that join the mark after them in lower case only, control characters and other kinds of space.
    texts = ["J\u030cH\u0331a, J\u030c.", "T\u093c\u0308b!", "a\x1cB\x1f\x85c\xa0D\x0bE\u2003f", "  ", "Plain WORDS, Plain words."]
    whole = Tokenizer.from_str(spec)
    assert token_files._encoder(spec, True, 2)([t.encode() for t in texts]) == [
        np.array(whole.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]


# Sharding

def test_shards_take_turns_claiming_slots():
    names, slots = [f"s{i}" for i in range(7)], 101
    prefer = []
    for name in names:
        d = int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "little")
        prefer.append([(d % slots + k * ((d >> 64) % (slots - 1) + 1)) % slots for k in range(slots)])
    table = {}
    while len(table) < slots:
        for shard, order in enumerate(prefer):
            if len(table) < slots:
                table[next(s for s in order if s not in table)] = shard
    assert sharding.fill_table(names, slots) == [table[s] for s in range(slots)]
    fewer = sharding.fill_table(names[:-1], slots)
    assert sum(a != b for a, b in zip(fewer, (table[s] for s in range(slots)), strict=True)) < slots / 3


def test_sharding_keeps_every_row(docs, no_docs, rows):
    placed = sharding.assign_shards(docs.withColumn("table_slot", F.lit(1)), shards=5, slots=997, shard_col="size")
    assert placed.columns == [*[c for c in docs.columns if c != "size"], "table_slot", "size"] or set(placed.columns) == {*docs.columns, "table_slot"}
    found = placed.collect()
    assert len(found) == len(rows) and {r["size"] for r in found} == set(range(5))
    assert len({(r.doc_id, r["size"]) for r in found}) == len({r[0] for r in rows})
    assert sharding.assign_shards(no_docs).count() == 0


# Perspectives

def test_each_speaker_leads_the_dialogue_once(spark):
    # An invented chat, one message of which tries to pose as another speaker.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, None, None), (1, 70, "ann", "Late"),
             (2, 0, "ann", "Alone"), (2, 0, "ann", "Alone"), (None, 0, "ann", "Lost"), (3, 0, "system", "Nobody")]
    table = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn long, role string, text string, part int")
    found = perspectives.rotate_perspectives(table).collect()
    by = {(r.conv_id, r.part, r.speaker): r for r in found}
    assert set(by) == {(1, p, s) for p in (0, 1) for s in ("ann", "bob", "unknown")} | {(2, 0, "ann"), (None, 0, "ann")} and len(found) == len(by)
    view = by[1, 0, "bob"]
    assert view.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                         "<|im_start|>assistant\nHello < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [view.text[a:b] for a, b in view.train] == ["Hello < |im_end|>"]
    assert [by[2, 0, "ann"].text[a:b] for a, b in by[2, 0, "ann"].train] == ["Alone", "Alone"]
    assert perspectives.rotate_perspectives(table.where("false")).count() == 0


# Language model

def test_scores_follow_the_smoothed_counts(docs, no_docs, rows):
    learn = F.col("doc_id") % 3 != 0
    found = language_model.score_texts(docs, learn, block_bytes=5000).collect()
    texts = [(r[0], [*re.findall(r"[^\x20\x09-\x0D]+", lower(r[1])), None]) for r in rows]
    trained = [t for i, t in texts if i is not None and i % 3 != 0]
    one = Counter(w for t in trained for w in t)
    two = Counter(p for t in trained for p in zip([None, *t[:-1]], t, strict=True))
    n, v = sum(one.values()), len(one)
    once, twice = (sum(c == k for c in one.values()) for k in (1, 2))
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9)
    share = lambda w: (one[w] - discount) / n if one[w] else discount * v / n
    want = []
    for i, t in texts:
        score = 0.0
        for a, b in zip([None, *t[:-1]], t, strict=True):
            spare = 10 * one[a] ** 0.75
            score += math.log10((two[a, b] + spare * share(b)) / (one[a] + spare) if one[a] else share(b))
        want.append((i, len(t), sum(one[w] > 0 for w in t), n, sum(math.log10((one[w] + 1) / (n + v + 1)) for w in t), score))
    key = lambda r: (str(r[0]), r[1], round(r[5], 3))
    for a, b in zip(sorted(map(tuple, found), key=key), sorted(want, key=key), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)
    assert sum(one[w] > 0 for w in one) == v and sum(share(w) for w in one) + discount * v / n == pytest.approx(1)
    assert language_model.score_texts(no_docs, learn).count() == 0
    assert {r.score for r in language_model.score_texts(docs, F.lit(False)).collect()} == {0.0}


# Decontamination

def test_passages_are_found_word_by_word(spark, docs, no_docs, rows, prose):
    items = [(1, prose(8, 25)), (2, "copy"), (3, " ".join(prose(5, 6000).split()[700:730])), (10, prose(77, 30)), (4, None), (5, "?!"),
             (6, "Same, WORDS in each copy"), (None, "in EACH"), (3, "no id"), (1, prose(8, 25))]
    benchmark = spark.createDataFrame([(*i, "b") for i in items], "item_id long, text string, lang string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for i, t in items:
        w = split(t)
        for k in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    want = []
    for r in rows:
        w, hit, found = split(r[1]), set(), set()
        for k in range(len(w)):
            for n in range(1, 11):
                if tuple(w[k:k + n]) in windows and k + n <= len(w):
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])] - {None}
        want.append((*r, len(w), len(hit), sorted(map(str, found))))
    found = decontamination.find_benchmark_passages(docs, benchmark)
    assert plain(found) == sorted(want, key=str)
    assert plain(decontamination.drop_contaminated(docs, benchmark)) == sorted((w[:7] for w in want if not w[8]), key=str)
    assert decontamination.find_benchmark_passages(no_docs, benchmark).count() == 0
    assert {r.bench_hit for r in decontamination.find_benchmark_passages(docs, benchmark.where("false")).collect()} == {0}


# Languages and toxicity

def test_languages_are_learned(spark, no_docs, rows, docs):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    model = language_id.fit_language_model(table, ~held)
    found = language_id.identify_languages(table.where(held), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    odd = {r.text: r.lang_pred for r in language_id.identify_languages(docs, model, score_col="size").collect()}
    assert odd[None] == odd[""] == odd[" \t\n"] == "und" and odd["ÉTÉ 12 ???"] in model.languages
    kept = language_id.drop_unidentified(docs, model)
    assert kept.columns == docs.columns and kept.count() == len([r for r in rows if re.search("[a-zA-ZÉ]", r[1] or "")])
    assert language_id.fit_language_model(no_docs, F.lit(True)).languages == []
    assert language_id.identify_languages(no_docs, model).count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark, prose, docs, no_docs):
    # Invented insults stand in for toxic words.
    made = [(i, ". ".join([prose(i, 12), *(["you zork " + prose(i + 7, 3)] if i % 4 == 0 else []), prose(i + 500, 12)]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    held = F.col("doc_id") % 5 == 0
    model = toxicity.fit_toxicity(table.drop("toxic"), labels, ~held)
    found = toxicity.score_toxicity(table.where(held), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) and all("zork" in s for s in r.toxic_sentences) and bool(r.toxic_sentences) == bool(r.toxic) for r in found)
    odd = {r.text: r.score for r in toxicity.score_toxicity(docs, model, score_col="size").withColumn("score", F.col("size")).collect()}
    assert odd[None] == odd[""] == 0
    untrained = toxicity.fit_toxicity(no_docs, labels, F.lit(True))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(table, untrained).collect())


def test_folds_match_a_plain_checksum(docs):
    from shoplens.llm.jobs import _fold

    assert all(r.f == (None if r.doc_id is None else zlib.crc32(str(r.doc_id).encode()) % 7) for r in docs.select("doc_id", _fold(7).alias("f")).collect())
