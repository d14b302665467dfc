"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foliolake.llm import (byte_bpe, compression_quality, decontamination, line_dedup, quality_rules, sharding,
                           similarity_join, substring_dedup, token_store, toxicity)
from foliolake.llm.graph import components
from foliolake.llm.labelled import labelled_texts
from foliolake.llm.text_pieces import encode_texts, slices
from foliolake.session import checkpoint_root, fresh_run_folder
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, n_lines string, score string, shard string, id string"


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "Beta", "gámma", "delta9", "of", "the", "to"]) + rng.choice(["", "", ".", "\n", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, short, blank, repeated, non-ASCII, overlapping and one long text."""
    rng = random.Random(4)
    passage = sentence(rng, 40)
    rows = [None, "", " ", "\n\n", "one", "ÄÖ ü\r\n", "a" * 300, "a" * 120, "x  y \n  z ", passage, passage, passage.upper()]
    rows += [sentence(rng, rng.randint(0, 90)) for _ in range(40)]
    rows += [sentence(rng, 5) + " " + passage + sentence(rng, rng.randint(0, 9)) for _ in range(12)]
    rows += ["\n".join(rng.choice(["A common line ", "a common LINE", "short", "", "\tanother shared line"]) for _ in range(6)) for _ in range(9)]
    rows += [" ".join(f"w{i}" for i in range(60000))]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "n", "s", "h", "i") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_repeated_lines(docs, texts, empty):
    expected = brute.lines(texts)
    found = line_dedup.dedupe_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == expected
    assert found[0].shard == "h" and line_dedup.dedupe_lines(empty).count() == 0


def test_lines_of_more_documents_only(spark):
    rows = [(i, "a line of three" + ("\na line of two" if i < 2 else "")) for i in range(3)]
    kept = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=3).collect()
    assert {r.doc_id: r.text for r in kept} == {0: rows[0][1], 1: "a line of two", 2: ""}


def test_rule_measurements(docs, texts, empty):
    found = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for doc, text in texts:
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute.measures(text)
        assert bool(r.failed & quality_rules.rule_bit("few_words")) == (r.n_words < 50)
    assert quality_rules.measure(empty).count() == 0


def test_ablation_counts_each_rule(spark):
    few, lines = quality_rules.rule_bit("few_words"), quality_rules.rule_bit("repeated_lines")
    ledger = spark.createDataFrame([(0,), (few,), (few | lines,), (lines,), (lines,)], "failed long")
    found = {r.rule: (r.n_failed, r.n_only, r.n_kept) for r in quality_rules.ablation(ledger, "web-1").collect()}
    assert found["few_words"] == (2, 1, 1) and found["repeated_lines"] == (3, 2, 1) and found["symbols"] == (0, 0, 1)


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 7, 100, 1009])
def test_shards_are_even_and_reproducible(spark, rows):
    df = spark.range(rows).select("id", F.lit("x").alias("slot"))
    found = sharding.shard_rows(df, ["id"], 7, seed=3).collect()
    places = {(r.shard, r.slot) for r in found}
    assert places == {(p % 7, p // 7) for p in range(rows)}
    again = sharding.shard_rows(df.repartition(5), ["id"], 7, seed=3).collect()
    assert sorted(found) == sorted(again)


def test_shards_take_repeated_and_null_rows(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,), (1,)], "id long")
    assert {(r.shard, r.slot) for r in sharding.shard_rows(df, ["id"], 2).collect()} == {(p % 2, p // 2) for p in range(5)}


def test_shards_keep_every_other_column(spark):
    names = ["id", "_bucket", "_within", "_offset", "_place", "key_0", "row", "place"]
    df = spark.createDataFrame([(i, *"abcdefg") for i in range(9)], ", ".join([f"{names[0]} long", *(f"{n} string" for n in names[1:])]))
    found = sharding.shard_rows(df, ["id"], 2)
    assert found.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r)[:8] for r in found.collect()) == [(i, *"abcdefg") for i in range(9)]


def test_long_walks_end_at_the_same_place(spark, monkeypatch):
    df = spark.range(500)
    places = sorted(sharding.shard_rows(df, ["id"], 1).collect())
    monkeypatch.setattr(sharding, "STEPS", 1)
    assert sorted(sharding.shard_rows(df, ["id"], 1).collect()) == places


def test_toxicity_learned_from_one_label(spark, docs):
    """Made-up labels: every labelled text is toxic."""
    model = toxicity.fit(docs, spark.createDataFrame([(i, 1) for i in range(12, 30)], "doc_id long, toxic int"))
    scores = {round(r.score, 9) for r in toxicity.score(docs, model).collect()}
    assert scores == {round(model.base_rate, 9)} and model.base_rate > 0.9


def test_repeated_strings(docs, texts, empty):
    expected = brute.repeats(texts, 50)
    for r in substring_dedup.remove_repeats(docs).collect():
        assert (bytes(r.kept), len(r.removed), sum(x.end - x.start for x in r.removed)) == expected[r.doc_id]
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_strings_over_many_chunks(docs, texts, monkeypatch):
    for name in ("CHUNK_BYTES", "SEGMENT_BYTES", "KEYS_PER_TASK"):
        monkeypatch.setattr(substring_dedup, name, 40_000 if name != "KEYS_PER_TASK" else 3000)
    expected = brute.repeats(texts, 50)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()} == {k: v[0] for k, v in expected.items()}


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 50, 400):
        for letters in (1, 2, 5):
            data = rng.integers(0, letters, size).astype(np.uint8) * 80
            found = [data.tobytes()[i : i + 56].ljust(56, b"\0") for i in substring_dedup.suffix_order(data, 50)]
            assert len(found) == size and found == sorted(found)


def test_benchmark_passages(spark, docs, texts, empty):
    items = [(1, texts[9][1]), (2, "alpha Beta"), (2, "the of"), (3, None), (4, "!?"), (11, texts[20][1]), (None, "w17 w18")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute.benchmark(texts, [(i, t) for i, t in items if i is not None] + [("-", "w17 w18")])
    for r in decontamination.find_benchmark(docs, benchmark).collect():
        n_words, n_hit, found = expected[r.doc_id]
        assert (r.n_words, len(r.hit_words), r["items"]) == (n_words, n_hit, [x for x in found if x != "-"])
    assert decontamination.find_benchmark(empty, benchmark).count() == 0
    untouched = decontamination.remove_benchmark(docs, benchmark.limit(0)).collect()
    assert {r.doc_id: r.text for r in untouched} == dict(texts)


def test_benchmark_in_blocks_and_removal(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(i, texts[i][1]) for i in (9, 20, 25, 30)], "item_id long, text string")
    once = {r.doc_id: r for r in decontamination.find_benchmark(docs, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 50)
    assert {r.doc_id: r for r in decontamination.find_benchmark(docs, benchmark).collect()} == once
    clean = decontamination.remove_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert all(left[i] == t for i, t in texts if not once[i].hit_words)
    assert decontamination.cut_words("One, two (three) four!", [1, 2]) == "One, ) four!"


def test_near_duplicates(spark, docs, texts, empty, monkeypatch):
    rng = random.Random(8)
    base = [f"word{i}" for i in range(200)]
    rows = list(texts)
    for _ in range(60):  # near copies that differ from each other in a few words
        copy = base[:]
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(200)] = f"other{rng.randrange(9)}"
        rows.append((len(rows), " ".join(copy)))
    sets = {i: brute.ngrams(t) for i, t in rows}
    close = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    label = {i: i for i in sets}
    while True:
        new = {i: min([label[i], *(label[j] for j in close[i])]) for i in sets}
        if new == label:
            break
        label = new
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (similarity_join.BLOCK_NGRAMS, 4000):
        monkeypatch.setattr(similarity_join, "BLOCK_NGRAMS", block)
        found = similarity_join.similar_texts(frame).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (label[i], len(close[i])) for i in sets}
    assert {r.doc_id for r in similarity_join.keep_one_of_each(frame).collect()} == {i for i in sets if label[i] == i}
    assert similarity_join.similar_texts(empty).count() == 0


def test_bands_reach_their_recall():
    bands, rows = similarity_join.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= similarity_join.MAX_HASHES


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


ODD = ["", None, "  ", "a  b", "a   b \n\n  c", "don't we'll", "aab" * 400, "日本語 テスト\r\n\tx", "trail  ", "x" * 5000, "<|endoftext|> a"]


def test_byte_pairs_equal_the_library():
    import tiktoken

    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" \n\tab é'sdtll1.,日") for _ in range(rng.randint(0, 50))) for _ in range(500)]
    pairs = byte_bpe.BytePairs(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for text, ids in zip(texts, encode_texts(pa.array(texts), pairs.encode_pieces)):
        assert ids.tolist() == library.encode_ordinary(text or "") and pairs.decode(ids) == (text or "").encode()


def test_merges_that_make_lower_ranks_come_first():
    """A made-up vocabulary where joining b and c opens a pair of lower rank with the letter before."""
    import base64

    import tiktoken

    names = [bytes([b]) for b in range(256)] + [b"abc", b"cab", b"bc", b"bcbc", b"aa", b"aaa"]
    file = "\n".join(f"{base64.b64encode(x).decode()} {i}" for i, x in enumerate(names))
    pairs = byte_bpe.BytePairs(file)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("abc") for _ in range(rng.randint(1, 30)))
        assert pairs.encode_pieces([text])[0].tolist() == library.encode_ordinary(text), text


def test_encoding_of_a_table(docs, texts, empty):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: t or "" for i, t in texts}
    assert all(r.n_tokens * 4 == len(r.tokens) for r in found) and byte_bpe.encode(empty, ranks).count() == 0


def test_codes_give_single_tokens():
    for ids in ([], [0], [50256] * 900, np.random.default_rng(0).integers(0, 50257, 3000), [70000, 1, 2**31]):
        ids = np.array(ids, np.uint32)
        codes = token_store.Codes(token_store.pack(ids))
        assert (codes.all() == ids).all() and [codes[i] for i in range(len(codes))] == ids.tolist()


def test_token_store(spark, docs, texts, empty, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 5000)
    file = vocabulary("byte_bpe_50k.json")
    library, path = Tokenizer.from_str(file), fresh_run_folder(checkpoint_root(spark), "tokens")
    token_store.write_tokens(docs, path, file, end_id=0)
    flat, expected = [], {}
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected[doc] = (len(flat), len(ids), np.array(ids, "<u4").tobytes())
        flat += ids
    found = {r.doc_id: (r.start, r.n_tokens, bytes(r.tokens)) for r in token_store.read_documents(spark, path).collect()}
    assert found == expected
    places = spark.createDataFrame([(p,) for p in [0, 17, 17, len(flat) - 1, len(flat), -1, None]], "place long")
    assert sorted((r.place, r.token) for r in token_store.read_tokens(spark, path, places).collect()) == [
        (p, flat[p]) for p in (0, 17, 17, len(flat) - 1)]
    path = fresh_run_folder(checkpoint_root(spark), "tokens")
    token_store.write_tokens(empty, path, file, end_id=0)
    assert token_store.read_documents(spark, path).count() == 0


def test_quality_learns_held_out_texts(spark, docs, texts, empty):
    """Made-up prose against made-up shouting."""
    rng = random.Random(5)
    good = [sentence(rng, 60) for _ in range(80)]
    bad = [" ".join(f"BUY{rng.randint(0, 99)}!! <b>" for _ in range(30)) for _ in range(80)]
    model = compression_quality.fit_texts([t.encode() for t in good[:60]], [t.encode() for t in bad[:60]])
    assert model.score([t.encode() for t in good[60:]]).min() > 0.7 > 0.3 > model.score([t.encode() for t in bad[60:]]).max()
    scores = {r.doc_id: r.score for r in compression_quality.score(docs, model).collect()}
    assert set(scores) == {i for i, _ in texts} and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    labels = spark.createDataFrame([(4, 1), (0, 0), (5, None)], "doc_id long, quality int")
    assert compression_quality.score(empty, compression_quality.fit(docs, labels)).count() == 0


def test_toxicity_finds_documents_and_sentences(spark, docs, texts, empty):
    """Made-up texts where one invented word makes a sentence toxic."""
    rng = random.Random(6)
    clean = [". ".join(sentence(rng, 8).replace("\n", "") for _ in range(6)) for _ in range(200)]
    toxic = [t.replace(". ", f". you {rng.choice(['grobnik', 'grobnish'])} ", 1) for t in clean[:100]]
    model = toxicity.fit_texts(toxic[:80] + clean[100:180], np.repeat([1, 0], 80))
    rows = spark.createDataFrame(list(enumerate(toxic[80:] + clean[180:])), "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(rows, model).collect()}
    assert all((found[i].score >= 0.5) == (i < 20) for i in found)
    assert all(s.number >= 1 for i in range(20) for s in found[i].sentences) and all(found[i].sentences for i in range(20))
    assert sorted(r.doc_id for r in toxicity.drop_toxic(rows, model).collect()) == sorted(i for i in found if found[i].score < 0.5)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and toxicity.drop_toxic(empty, model).count() == 0
    assert kept.count() == toxicity.score(docs, model).where("score < 0.5").count()
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert set(scores) == {i for i, _ in texts} and all(0 <= s <= 1 for s in scores.values())
    one_kind = toxicity.fit(docs, spark.createDataFrame([(4, 0), (0, 1), (5, None)], "doc_id long, toxic int"))
    assert toxicity.score(docs, one_kind).where("score >= 0.5").count() == 0 and toxicity.score(empty, model).count() == 0


def test_labelled_sample_is_bounded_and_whole(spark):
    """Made-up rows: repeated ids and labels, nulls, empty and long texts, a label without its document."""
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(1, "text 1"), (None, "x"), (60, None), (61, ""), (62, "y" * 99)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, "a") for i in range(50)] + [(1, 1, "b"), (None, 1, "c"), (2, None, "d"), (60, 0, "e"),
                                                                            (61, 0, "f"), (62, 0, "g"), (99, 0, "h")],
                                   "doc_id long, toxic int, text string")
    rows = labelled_texts(docs, labels, "toxic", 100)
    assert sorted(rows) == sorted([(f"text {i}", i % 2) for i in range(50)] + [("y" * 99, 0)])
    few = labelled_texts(docs, labels, "toxic", 10)
    assert set(few) < set(rows) and sum(label for _, label in few) <= 10 and len(few) <= 20
    assert labelled_texts(docs.limit(0), labels, "toxic", 10) == []


def test_slices_keep_every_text_in_order():
    """Made-up texts with nulls, empty ones and some longer than a slice."""
    texts = pa.array([None, "", "a" * 30, "b", "c" * 9, None, "d" * 11, "", "e"])
    parts = slices(texts, 10)
    assert [t for part in parts for t in part.to_pylist()] == texts.to_pylist() and len(parts) > 2
    assert all(sum(len(t or "") for t in part.to_pylist()[1:]) <= 10 for part in parts)
    assert slices(texts[:0]) == []
