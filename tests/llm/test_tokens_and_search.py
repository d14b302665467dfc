"""SentencePiece encoding, ranked search and token alignment against plain versions."""

import os
import random
from functools import partial

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from foliolake.llm import ranked_search, sentence_pieces, token_alignment
from foliolake.llm.known_pieces import KnownPieces
from foliolake.llm.queries import aligned_tokens, benchmark_search, piece_encoded_documents, piece_model, tokenizer_file
from tests.llm import brute

SCHEMA = "doc_id long, text string, id string, n string, score string, part string, block string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blanks, markers, control characters, many scripts, ties and a long text."""
    rng = random.Random(7)
    parts = [" ", "  ", "▁", "the", "ing", "a", "Re", "é", "日本", "𝄞", "\n", "1", ".", "'s", "\x00", "\x1c"]
    rows = [None, "", " ", "▁", "<s> x </s>", "<|endoftext|> it's", "one word", "one word", "x　 y  "]
    rows += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows += [" ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    rows += [" ".join(f"wörd{i % 999}" for i in range(40_000)), "ab" * 60_000]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "i", "n", "s", "p", "b") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model())


def test_pieces_equal_the_library(spark, docs, texts, library):
    found = sentence_pieces.decode(sentence_pieces.encode(docs, piece_model()), piece_model()).collect()
    expected = {doc: library.encode(text or "") for doc, text in texts}
    assert {r.doc_id: r.tokens for r in found} == expected
    assert {r.doc_id: r.decoded for r in found} == {doc: library.decode(ids) for doc, ids in expected.items()}
    assert sentence_pieces.encode(docs.limit(0), piece_model()).count() == 0


def test_decoding_in_stretches(library, texts, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "DECODED_IDS", 4)
    pieces = sentence_pieces.Pieces(piece_model())
    for _, text in texts[:150]:
        ids = library.encode(text or "")
        assert pieces.decode(np.array(ids, np.uint32)) == library.decode(ids)


def test_known_pieces_start_anew(library, texts):
    """Results don't depend on what the store still holds."""
    pieces = sentence_pieces.Pieces(piece_model())
    small = KnownPieces(pieces.encode, sentence_pieces.marked_words, limit=5)
    import pyarrow as pa

    column = pa.array([text for _, text in texts[:150]], pa.string())
    found = list(small.texts(column, 100))
    assert [x.tolist() for x in found] == [library.encode(text or "") for _, text in texts[:150]]


@pytest.mark.parametrize("bucket, first, heavy", [(4096, 8192, 8), (7, 3, 1)])
def test_search_equals_scoring_everything(spark, docs, texts, monkeypatch, bucket, first, heavy):
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(ranked_search, "FIRST_ROWS", first)
    monkeypatch.setattr(ranked_search, "HEAVY_TERMS", heavy)
    items = [(0, "alpha beta"), (1, "Delta the one WORD wörd5"), (2, None), (3, "nowhere"), (4, "a 1 ing gamma alpha delta beta é")]
    queries = spark.createDataFrame([(i, t, "r") for i, t in items], "item_id int, text string, rank string")
    found = ranked_search.search(docs, queries, top=12)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute.ranked(texts, items, 12))


def test_search_in_blocks_of_queries(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 2)
    items = [(i, t) for i, t in enumerate(["alpha beta", "gamma", "delta one", "word"])]
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.search(docs, queries, top=5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute.ranked(texts, items, 5))


def test_search_of_empty_tables(spark, docs):
    queries = spark.createDataFrame([(1, "alpha")], "item_id int, text string")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_query_texts_that_share_an_id(spark, docs, texts):
    queries = spark.createDataFrame([(None, "alpha"), (None, "beta alpha"), (None, "alpha")], "item_id int, text string")
    found = ranked_search.search(docs, queries, top=9)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == brute.ranked(texts, [(None, "alpha beta")], 9)


def both_tokens(texts, library):
    """(doc, A tokens, B tokens) as (id, bytes), from the two libraries."""
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    byte_of = token_alignment.byte_characters()
    name = {i: bytes(byte_of[c] for c in token) for token, i in tokenizer.get_vocab().items() if all(c in byte_of for c in token)}
    piece = lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
    for doc, text in texts:
        if not text or "▁" in text:
            yield doc, [], []
        else:
            yield (doc, [(i, name[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids],
                   [(i, piece(i)) for i in library.encode(text)])


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_alignment_equals_comparing_all_tokens(spark, texts, library, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    short = [row for row in texts if len(row[1] or "") < 5000]
    docs = spark.createDataFrame([(i, t, "i", "n", "s", "p", "b") for i, t in short], SCHEMA).repartition(3)
    align = partial(token_alignment.align_documents, byte_vocabulary=tokenizer_file("byte_bpe_50k.json"), piece_model=piece_model())
    found = align(docs, with_groups=True).collect()
    expected = brute.aligned(both_tokens(short, library))
    assert {r.doc_id: (r.groups, r.n_links, r.n_best, r.count_sum) for r in found} == expected
    assert all(r.groups_sha256 == (brute.sha(r.groups) if r.groups else "") for r in found)
    assert all(r.n_groups == len(r.groups.split(";")) * bool(r.groups) for r in found)
    assert align(docs.limit(0)).count() == 0


def test_queries_over_tables(spark, data_root, library):
    folder = os.path.join(data_root, "odd")
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()]
    ids = {doc: library.encode(text or "") for doc, text in documents}
    assert ({tuple(r) for r in piece_encoded_documents(spark, folder).collect()}
            == {(doc, len(x), brute.sha(",".join(map(str, x))), brute.sha(library.decode(x))) for doc, x in ids.items()})
    best = benchmark_search(spark, folder).collect()
    assert len({(r.item_id, r.rank) for r in best}) == len(best) and max(r["rank"] for r in best) == 50
    aligned = {r.doc_id: r for r in aligned_tokens(spark, folder).collect()}
    assert {doc: r.n_b for doc, r in aligned.items()} == {doc: len(x) for doc, x in ids.items()}
