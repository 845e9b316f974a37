"""Token files: documents as range-coded token ids, in order of their ids.

A token file is a Parquet dataset, so it can lie in any store Spark writes to.
Each row is a segment: the documents it holds, their token counts, and one
coded stream of checksummed blocks (see ``range_coder``).
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm import range_coder
from cumulus.llm.words import chunks
from cumulus.operators.joins import checked_broadcast

SEGMENT_TOKENS = 1000 * range_coder.BLOCK
CACHED_PIECES = 600_000
CACHED_BYTES = 32 << 20
SPACE = "\u0120"  # how byte-level vocabularies write a space
SPACES = r" ([\t-\r \x{85}\p{Z}]|$)"  # texts with white space after a space, or a space at their end
SEGMENTS = ("part int, segment int, doc_ids array<bigint>, counts array<bigint>, "
            "n_tokens bigint, ids binary")


def _runs(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` that begin and last as told, one after another."""
    ends = np.cumsum(lengths)
    return data[np.arange(lengths.sum()) + np.repeat(begins - ends + lengths, lengths)]


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, remembering pieces.

    Such tokenizers never join a token across a single space that a
    non-space character follows. Texts are cut there, and each different piece is
    encoded once, together with many others: its first token is the one that begins
    with a space. Pieces are remembered in one Arrow column and their ids in one
    array, which take a tenth of the memory of Python objects.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(names.values()) + 1, bool)
        self.opens[[i for name, i in names.items() if name.startswith(SPACE)]] = True
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)  # of all known pieces, one after another
        self.sizes = np.zeros(0, np.int64)
        self.used = np.zeros(0, np.int64)  # the call that last asked for the piece
        self.calls = 0

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces, each with a space before it."""
        ids, sizes = [self.ids], [self.sizes]
        for i in range(0, len(pieces), 5_000):
            some = self._encoded([" " + " ".join(pieces[i:i + 5_000].to_pylist())])[0]
            ids.append(some)
            sizes.append(np.diff(np.flatnonzero(self.opens[some]), append=len(some)))
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.used = np.append(self.used, np.full(len(pieces), self.calls))

    def _forget(self) -> None:
        """Keep the half of the pieces that was asked for last."""
        kept = np.sort(np.argsort(self.used, kind="stable")[len(self.used) // 2:])
        self.ids = _runs(self.ids, (np.cumsum(self.sizes) - self.sizes)[kept], self.sizes[kept])
        self.known, self.sizes, self.used = (
            self.known.take(pa.array(kept)), self.sizes[kept], self.used[kept])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of these different pieces is among the known ones."""
        if len(self.known) > CACHED_PIECES or self.known.nbytes > CACHED_BYTES:
            self._forget()
        self.calls += 1
        found = pc.index_in(pieces, value_set=self.known)
        new = found.is_null().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy().astype(np.int64)
        places[new] = len(self.known) + np.arange(new.sum())
        if new.any():
            self._learn(pieces.filter(pa.array(new)))
        self.used[places] = self.calls
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text of a column without nulls."""
        apart = pc.match_substring_regex(texts, SPACES)
        for string in self.special:
            apart = pc.or_(apart, pc.match_substring(texts, string))
        apart = apart.to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [None] * len(texts)
        for i in np.flatnonzero(apart):
            out[i] = self._encoded([texts[i].as_py()])[0]
        plain = np.flatnonzero(~apart)
        if not len(plain):
            return out
        parts = pc.split_pattern(texts.take(pa.array(plain)), " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        coded = pc.dictionary_encode(parts.flatten())
        codes, pieces = coded.indices.to_numpy(), coded.dictionary.cast(pa.large_string())
        firsts = offsets[:-1]  # the first piece of a text has no space before it
        later = np.ones(len(codes), bool)
        later[firsts] = False
        spaced = np.zeros(len(pieces), bool)
        spaced[codes[later]] = True
        places = np.zeros(len(pieces), np.int64)
        places[spaced] = self._places(pieces.filter(pa.array(spaced)))
        lengths = np.zeros(len(codes), np.int64)
        lengths[later] = self.sizes[places[codes[later]]]
        ids = _runs(self.ids, np.append(np.cumsum(self.sizes) - self.sizes, 0)[places[codes]], lengths)
        ends = np.append(0, np.cumsum(lengths))[offsets]
        opening = self._encoded(pieces.take(pa.array(codes[firsts])).to_pylist())
        for i, first, start, end in zip(plain, opening, ends[:-1], ends[1:]):
            out[i] = np.concatenate([first, ids[start:end]])
        return out


@functools.cache
def encoder_of(path: str) -> PieceEncoder:
    """One encoder per worker process, which serves many tasks."""
    return PieceEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                 partitions: int | None = None) -> None:
    """Write (doc_id, text) rows as a token file in ascending order of doc_id.

    ``tokenizer`` is the path of a byte-level tokenizer file that every
    executor can read. Null texts are empty; every document ends with
    ``end_id``. Null ids come first; repeated ids stay separate, in an order that
    depends on their texts alone. Special tokens' strings inside a text become those
    tokens. Long texts are encoded whole.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        encoder, part, number = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            stream = np.concatenate([ids for _, ids in held])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
                "doc_ids": pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
                "counts": pa.array([[len(ids) for _, ids in held]], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(stream)], pa.int64()),
                "ids": pa.array([range_coder.encode(stream)], pa.binary())})

        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in chunks(batch.column(1).fill_null("")):
                for doc_id, ids in zip(islice(doc_ids, len(texts)), encoder.encode(texts)):
                    held.append((doc_id, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= SEGMENT_TOKENS:
                        yield flush()
                        held, size, number = [], 0, number + 1
        if held:
            yield flush()

    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("text")  # not the text itself, as range keys are sampled to the driver
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(n, "doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file, from its decoded ids: doc_id, start (ids
    of all documents before it), n_tokens, and the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    order = Window.orderBy("part", "segment")  # one row per segment, not per document
    starts = files.select(
        F.col("part").alias("p"), F.col("segment").alias("s"),
        (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("first"))
    placed = files.join(checked_broadcast(starts, 100_000),
                        (F.col("part") == F.col("p")) & (F.col("segment") == F.col("s")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, counts, data = (c[row] for c in batch.columns)
                counts = np.array(counts.as_py(), np.int64)
                ids = range_coder.decode(data.as_py())
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids.as_py(), pa.int64()),
                    "start": pa.array(first.as_py() + ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(ids[e - c:e]) for e, c in zip(ends, counts)],
                                          pa.int64())})

    return placed.select("first", "doc_ids", "counts", "ids").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
