"""Each stage of the corpus pipeline on documents made up here, and the whole of it on the smallest tables."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from foliolake.llm import byte_bpe
from foliolake.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def size(text):
    return None if text is None else len(text)


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", "made up", size(text)) for i, text in texts.items()], SCHEMA)


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(count)]


def kept(df):
    assert df.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    rows = {r.doc_id: r for r in df.collect()}
    assert all(r.n_chars == size(r.text) for r in rows.values())
    return {i: r.text for i, r in rows.items()}


def test_toxic_documents_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    stayed = pipeline.drop_toxic(spark, docs, folder)
    assert stayed.columns == docs.columns
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic IS NOT NULL")
    shares = dict(labels.join(stayed.select("doc_id", F.lit(1).alias("stays")), "doc_id", "left").groupBy("toxic")
                  .agg(F.avg(F.coalesce("stays", F.lit(0)))).collect())
    assert shares[0] > 0.95 and shares[1] < 0.1


def test_repeated_lines_go(spark):
    texts = {1: "a line of its own\nshared by two", 2: "Shared by two \nanother line", 3: "shared by two", 4: "", 5: None}
    found = kept(pipeline.drop_repeated_lines(spark, documents(spark, texts), ""))
    assert {i: text or "" for i, text in found.items()} == {1: texts[1], 2: "another line", 4: "", 5: ""}


def test_one_copy_stays(spark):
    first, other = words(1, 200), words(2, 200)
    near = first[:100] + ["changed"] + first[101:]
    texts = {3: " ".join(first), 7: " ".join(near), 9: " ".join(first), 4: " ".join(other), 5: "", 6: None}
    found = set(kept(pipeline.keep_one_copy(spark, documents(spark, texts), "")))
    assert {3, 4} <= found and not found & {7, 9}


def test_benchmark_passages_are_cut(spark, tmp_path):
    item, before, after = words(3, 30), words(4, 50), words(5, 50)
    spark.createDataFrame([("q1", " ".join(item))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {1: " ".join(before + item + after), 2: " ".join(before), 3: None}
    found = kept(pipeline.cut_benchmark(spark, documents(spark, texts), str(tmp_path)))
    assert set(found) == set(texts) and found[2] == texts[2]
    assert found[1].split() == before + after


def test_ids_decode_to_the_texts(spark):
    texts = {1: "Ein Satz, 12 Wörter?\n\n  no", 2: "", 3: "日本語 🙂"}
    encoded = pipeline.encode(spark, documents(spark, texts), "")
    decoded = byte_bpe.decode(encoded, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == texts


def test_all_stages_in_turn(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = pipeline.run(spark, folder)
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
