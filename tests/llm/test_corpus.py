"""Mixing and token files on rows made up for the tests."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm import mixing, range_coder, tokens


def test_targets_reshare_what_a_small_source_cannot_give(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 500), (None, 400), ("c", 0)],
                                    "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, mixing.MixPlan()).collect()}
    assert got["a"] == 300 and got["c"] == 0  # three times its size; no words
    assert got["b"] == pytest.approx(700 * 2 / 7) and got[None] == pytest.approx(700 * 5 / 7)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 40 + 1), ("a", "b", None)[i % 7 % 3], "x") for i in range(3000)]
    rows += [(9000, None, "a", "x"), (9001, "", None, "x"), (5, rows[5][1], rows[5][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")
    plan = mixing.MixPlan(slice_rows=100)
    size = mixing.word_count(F.col("text"))
    mixed = mixing.with_copies(docs, plan).withColumn("size", size)
    per = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("mix.copies")).alias("taken"),
                                      F.first("mix.target").alias("target")).collect()
    assert len(per) == 3 and all(abs(r.taken - r.target) <= 40 for r in per)
    first = sorted(map(tuple, mixing.mixed(docs, plan).select("doc_id").collect()), key=str)
    again = sorted(map(tuple, mixing.mixed(docs.repartition(5), plan).select("doc_id").collect()),
                   key=str)
    assert first == again and len(first) > 0
    assert mixing.mixed(docs.limit(0), plan).count() == 0


def test_copies_follow_importance(spark):
    rows = [(i, "w " * 20, "a" if i % 3 else "b", float(i % 4)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    plan = mixing.MixPlan(slice_rows=300)
    got = mixing.with_copies(docs, plan, importance="worth").select("source", "worth", "mix.*").collect()
    for source in "ab":
        some = [r for r in got if r.source == source]
        mean = {w: sum(r.copies for r in some if r.worth == w) / sum(r.worth == w for r in some)
                for w in (0, 1, 2, 3)}
        # by hand: least(3, level * worth), with the level at which the words reach the target
        each, level = some[0].target / some[0].source_size, 0.0
        while sum(min(3, level * w) for w in (1, 2, 3)) / 4 < min(each, 9 / 4):
            level += 0.001
        assert mean[0] == 0
        assert all(mean[w] == pytest.approx(min(3, level * w), abs=0.12) for w in (1, 2, 3)), (mean, level)
        assert all(int(min(3, level * r.worth) - 0.1) <= r.copies <= 3 for r in some)
        assert abs(sum(20 * r.copies for r in some) - some[0].target) <= 20


def test_long_documents_are_damped(spark):
    docs = spark.createDataFrame([(i, "w " * (1000 if i % 2 else 10), "ab"[i % 5 > 2]) for i in range(2000)],
                                 "doc_id long, text string, source string")
    size = mixing.word_count(F.col("text"))
    copies = lambda power: dict(map(tuple, mixing.with_copies(
        docs, mixing.MixPlan(damping=power)).where("source = 'b'").groupBy(size).agg(
            F.avg("mix.copies")).collect()))
    even, damped = copies(0.0), copies(0.25)
    assert even[10] == pytest.approx(even[1000], abs=0.1) and damped[10] > 2 * damped[1000]


def test_coded_ids_keep_their_bytes():
    """Files written earlier stay readable only while the coder makes the same bytes."""
    n = np.arange(30_000)
    coded = range_coder.encode(n ** 2 // 7 % (n % 997 + 3) * 50)
    assert zlib.crc32(coded) == 1797426969


@pytest.mark.parametrize("ids", [[], [5], [0] * 9000, list(range(5000)), [3, 1, 2] * 4000])
def test_range_coder_round_trip(ids):
    assert range_coder.decode(range_coder.encode(np.array(ids, np.int64))).tolist() == ids


def test_damaged_blocks_are_noticed():
    data = bytearray(range_coder.encode(np.random.default_rng(1).integers(0, 999, 9000)))
    data[-500] ^= 1  # deliberately damaged
    with pytest.raises(ValueError):
        range_coder.decode(bytes(data))


def test_token_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b   c", " x \n \ty ", "it's <|endoftext|> 12", None, "", "é 日本 word " * 50]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokens.write_tokens(docs, str(tmp_path / "t"), path, partitions=3)
    got = sorted(map(tuple, tokens.read_token_index(spark, str(tmp_path / "t")).collect()))
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, t in sorted((9 - i, t or "") for i, t in enumerate(texts)):
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_remembered_pieces_take_little_memory():
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tracemalloc.start()
    try:
        for i in range(0, 100_000, 10_000):
            encoder.encode(pa.array([" ".join(f"x{n}" for n in range(i, i + 10_000))]))
        assert tracemalloc.get_traced_memory()[0] < 100_000 * 60  # bytes, for the ids and places
    finally:
        tracemalloc.stop()


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(tokens, "CACHED_PIECES", 20)
    encoder, tokenizer = tokens.PieceEncoder(path), Tokenizer.from_file(path)
    for i in [*range(0, 90, 9), 0, 45, 81]:
        text = " ".join(f"word{n} often" for n in range(i, i + 9))
        assert encoder.encode(pa.array([text]))[0].tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 40
