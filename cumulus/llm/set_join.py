"""Exact Jaccard join of word-shingle sets by partitioning the universe.

If two sets are similar, few shingles lie in only one of them. Hashing cuts
the universe of shingles into more segments than that number, so the sets
agree entirely on some segment: a signature of each segment's subset finds
every similar pair. A segment may also carry the subset's one-deletion
neighbourhood; it then tolerates a difference and stands for two segments.
How many segments a band of set sizes gets, and how many of them carry
neighbourhoods, is chosen by the expected cost of signatures and of chance
meetings.

Unrelated sets mostly meet in segments that hold next to nothing. So there are
some more segments than needed, and each set signs only its fullest ones, ties
broken by content. No pair is lost: of the segments that the set with the
higher bar signs, one is the same in the other set, which signs it too.

Groups that share a signature are never expanded into pairs. Equal sets are
one class. Every class is first compared with the smallest class of its
groups; only groups that still fall into several components are compared in
full, in blocks of bounded size.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import components, local_roots
from cumulus.llm.storage import stored, temporary
from cumulus.llm.words import chunks, mix, shingle_sets
from cumulus.operators.joins import checked_broadcast

BAND_GROWTH = 1.5
#: Cost of a chance meeting with any one of all sets, in signatures: most sets
#: are in other bands, and comparing two sets costs less than shuffling a signature.
MEETING = 0.02
#: Segments without neighbourhood, for each one that a set signs.
SPARE = 1.25
MAX_BROADCAST = 1_000_000  # shared signatures sent to every task; more are joined by a shuffle
#: Signatures are shuffled in up to PASSES parts, one after another, so that the disks
#: hold one part at a time. Fewer than PASS_SETS sets are not worth a pass.
PASSES, PASS_SETS = 3, 10_000
SAME = ["k1", "k2", "n_shingles"]  # alike for equal sets only


@dataclass(frozen=True)
class Similarity:
    """Sets link when 100 * intersection >= percent * union."""

    words: int = 5
    percent: int = 80

    def holds(self, common, size_a, size_b):
        return 100 * common >= self.percent * (size_a + size_b - common)

    def allows(self, differing, size_a, size_b):
        """Whether sets may link that differ in at least so many shingles."""
        return (100 + self.percent) * differing <= (100 - self.percent) * (size_a + size_b)


@dataclass(frozen=True)
class Band:
    """Sizes low..high, cut into ``segments``. The first ``loose`` of them
    carry one-deletion neighbourhoods; of the others a set signs the ``signed``
    fullest."""

    low: int
    high: int
    segments: int
    loose: int
    signed: int


def allocate(low: int, high: int, similarity: Similarity, n_sets: int) -> Band:
    """The cheapest segments that still catch every similar pair of a band."""
    t = similarity.percent / 100
    differing = int(2 * high * (1 - t) / (1 + t) + 1e-9)
    size = math.sqrt(low * high)

    def band(loose: int) -> Band:
        signed = differing + 1 - 2 * loose
        return Band(low, high, loose + math.ceil(SPARE * signed), loose, signed)

    def cost(option: Band) -> float:
        held = size / option.segments
        empty = math.exp(-held)
        filled = (option.segments - option.loose) * (1 - empty)
        chance = (max(0.0, option.signed - filled) * empty
                  + option.loose * (empty * (1 + held)) ** 2)
        return option.signed + option.loose * (1 + held) + MEETING * n_sets * chance

    return min((band(loose) for loose in range((differing + 1) // 2 + 1)), key=cost)


class Signatures:
    """Signatures of shingle sets; bands are allocated when first needed."""

    def __init__(self, similarity: Similarity, n_sets: int):
        self.similarity, self.n_sets = similarity, n_sets
        self.bands: list[Band] = []

    def _band(self, i: int) -> Band:
        while len(self.bands) <= i:
            low = self.bands[-1].high + 1 if self.bands else 1
            self.bands.append(allocate(low, max(low, int(low * BAND_GROWTH)), self.similarity,
                                       self.n_sets))
        return self.bands[i]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures in the set's own band, and in larger ones that may hold
        a similar set."""
        out, i = [], 0
        spread = mix(shingles, 1)
        while self._band(i).low * self.similarity.percent <= 100 * len(shingles):
            band = self._band(i)
            if band.high >= len(shingles):
                segment = (spread >> np.uint64(20)) % np.uint64(band.segments)
                sums = np.zeros(band.segments, np.uint64)
                np.add.at(sums, segment, spread)
                salt = np.arange(band.segments, dtype=np.uint64) + np.uint64(i << 32)
                salt = mix(salt, 2)
                whole = mix(sums + salt)
                out.append(whole[:band.loose])
                held = np.bincount(segment.astype(np.int64), minlength=band.segments)
                fullest = np.lexsort((whole[band.loose:], held[band.loose:]))
                out.append(whole[band.loose:][fullest[len(fullest) - band.signed:]])
                if band.loose:
                    some = segment < band.loose
                    at = segment[some]
                    out.append(mix(sums[at] - spread[some] + salt[at]))
            i += 1
        return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _outside(component: np.ndarray) -> np.ndarray:
    """Members outside the largest component: every link that is still unknown
    has an end among them."""
    _, of, members = np.unique(component, return_inverse=True, return_counts=True)
    return np.flatnonzero(of != members.argmax())


def _common(sets: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each chosen set, how many shingles it has in common with every set."""
    if not len(chosen):
        return
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    ends = np.cumsum(np.bincount(shingle))
    begins, holders = ends - np.diff(ends, prepend=0), owner[order]
    first = np.cumsum(sizes) - sizes
    for i in chosen:
        mine = shingle[first[i]:first[i] + sizes[i]]
        lengths = ends[mine] - begins[mine]
        at = np.repeat(begins[mine] - (np.cumsum(lengths) - lengths), lengths)
        yield i, np.bincount(holders[at + np.arange(len(at))], minlength=len(sets))


def _screen_groups(similarity: Similarity):
    """Keeps a group if sets of two components may link, judged by the
    differences within the part of the universe that ``shingles`` hold."""
    def screen(rows: pd.DataFrame) -> pd.DataFrame:
        kept = rows[["leader", "i", "j"]].head(1)
        rows = rows.drop_duplicates("id")
        component, size = rows["component"].to_numpy(), rows["n"].to_numpy()
        sets = rows["shingles"].to_numpy()
        held = np.array([len(s) for s in sets])
        for i, common in _common(sets, _outside(component)):
            differing = held[i] + held - 2 * common
            if (similarity.allows(differing, size[i], size) & (component != component[i])).any():
                return kept
        return kept.head(0)
    return screen


def _compare_groups(similarity: Similarity):
    """Links between components within a group of sets, as ties to the smallest
    linked id."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        ids, sets = rows["id"].to_numpy(), rows["shingles"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for i, common in _common(sets, _outside(rows["component"].to_numpy())):
            linked = np.flatnonzero(similarity.holds(common, sizes[i], sizes))
            left.append(np.full(len(linked), i))
            right.append(linked)
        roots = local_roots(np.concatenate(left), np.concatenate(right), len(ids))
        tied = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[tied], "b": ids[roots[tied]]})
    return compare


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows (id, text) in batches of few texts, as their sets take more memory."""
    for batch in batches:
        start = 0
        for texts in chunks(batch.column(1)):
            yield batch.slice(start, len(texts))
            start += len(texts)


def _meetings(rows: DataFrame, similarity: Similarity) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Describes the set of every row (doc_id, n_shingles, k1, k2), names each class
    of equal sets (k1, k2, n_shingles, id), and lists the classes that share a signature
    with others (signature, id, leader, members)."""
    n_sets = rows.count()
    passes = min(PASSES, 1 + n_sets // PASS_SETS)
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(similarity, n_sets)
        for batch in _slices(batches):
            sets = list(shingle_sets(batch.column(1), similarity.words))
            sums = [[s.sum(), mix(s, 3).sum()] for s in sets]
            sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                 _lists([signatures.of(s) for s in sets])],
                ["doc_id", "n_shingles", "k1", "k2", "signatures"])

    with temporary() as keep:
        described = stored(rows.mapInArrow(
            describe, "doc_id long, n_shingles long, k1 long, k2 long, signatures array<long>"),
            "shingle_sets")
        filled = described.where("n_shingles > 0 and doc_id is not null")
        classes = keep(filled.groupBy(*SAME).agg(F.min("doc_id").alias("id")), "classes")
        # Few signatures are shared by different sets. They are found without moving any set's
        # signatures together, and only their rows take part in what follows.
        signed = filled.select(F.col("doc_id").alias("id"), F.xxhash64(*SAME).alias("key"),
                               F.explode("signatures").alias("signature"))

        def members(i: int) -> DataFrame:
            some = signed.where(F.pmod("signature", F.lit(passes)) == i)
            shared = stored(some.groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                            .where("low != high").select(F.col("signature").alias("s")), "shared_signatures")
            return (some.join(checked_broadcast(shared, MAX_BROADCAST), F.col("signature") == F.col("s"),
                              "left_semi")
                    .join(classes.select("id"), "id", "left_semi").select("signature", "id"))

        entries = functools.reduce(DataFrame.union, [
            stored(members(i), "signature_members") for i in range(passes)])
        groups = entries.groupBy(F.col("signature").alias("s")).agg(
            F.min("id").alias("leader"), F.count("*").alias("members"))
        met = keep(entries.join(groups, F.col("signature") == F.col("s"))
                   .select("signature", "id", "leader", "members"), "signature_groups")
        return keep(described.drop("signatures"), "shingle_counts"), classes, met


def similar_documents(docs: DataFrame, similarity: Similarity = Similarity(),
                      block: int = 1000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, its own
    included. A-Z count as a-z; words are what ASCII white space separates.
    Texts that are null, empty or without words link with nothing. Rows with a
    repeated id are one node; rows with a null id link with nothing and have a
    null component. ``block`` bounds how many sets one task compares in full.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with temporary() as keep:
        return keep(_grouped(rows, similarity, block), "document_groups")


def _grouped(rows: DataFrame, similarity: Similarity, block: int) -> DataFrame:
    described, classes, met = _meetings(rows, similarity)
    needed = met.select(F.col("id").alias("node")).distinct()

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(list(shingle_sets(batch.column(1), similarity.words)))],
                ["id", "shingles"])

    sets = stored(rows.join(checked_broadcast(needed, MAX_BROADCAST), F.col("doc_id") == F.col("node"),
                            "left_semi")
                  .mapInArrow(rebuild, "id long, shingles array<long>"), "met_sets")

    # a quarter of the universe rules out most meetings by chance, at a quarter of the shuffle
    parts = sets.select("id", F.size("shingles").alias("n"), F.filter(
        "shingles", lambda s: s.bitwiseAND(F.lit(3)) == 0).alias("shingles"))

    def with_leaders(pairs: DataFrame, of: DataFrame) -> DataFrame:
        """``pairs`` with the columns of both sets; sets in no pair stay where they are."""
        leaders = checked_broadcast(pairs.select(F.col("leader").alias("id")).distinct(), MAX_BROADCAST)
        other = of.join(leaders, "id", "left_semi").select(
            *[F.col(c).alias(f"leader_{c}") for c in of.columns])
        return of.join(checked_broadcast(pairs, MAX_BROADCAST), "id").join(
            other, F.col("leader") == F.col("leader_id"))

    # first round: every class with the leaders of its groups
    pairs = stored(met.where("id != leader").select("id", "leader").distinct(), "leader_pairs")
    common = F.size(F.array_intersect("shingles", "leader_shingles"))
    size, leader_size = F.size("shingles"), F.size("leader_shingles")
    close = stored(with_leaders(pairs, parts).where(similarity.allows(
        size + leader_size - 2 * common, F.col("n"), F.col("leader_n"))).select("id", "leader"),
        "close_pairs")
    links = stored(with_leaders(close, sets).where(similarity.holds(common, size, leader_size))
                   .select(F.col("id").alias("a"), F.col("leader").alias("b")), "leader_links")
    found = stored(components(links), "leader_components")

    # second round: groups that are not one component yet; those with the same
    # leader mostly overlap, so they are compared as one
    placed = met.where("members > 2").join(found, F.col("id") == F.col("node"), "left") \
        .select("signature", "leader", "id", F.coalesce("component", "id").alias("component"))
    unsettled = (placed.groupBy("signature")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select(F.col("signature").alias("s")))
    members = stored(placed.join(unsettled, F.col("signature") == F.col("s"), "left_semi")
                     .select("leader", "id", "component").distinct(), "unsettled_members")
    blocks = members.groupBy(F.col("leader").alias("of")).agg(
        F.ceil(F.count("*") / block).alias("blocks"))
    dealt = (members.join(blocks, F.col("leader") == F.col("of"))
             .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("leader", "id", "component", F.least("own", "with").alias("i"),
                     F.greatest("own", "with").alias("j")))
    group = ["leader", "i", "j"]
    likely = stored(dealt.join(parts, "id").groupBy(*group).applyInPandas(
        _screen_groups(similarity), "leader long, i long, j long"), "likely_groups")
    more = stored(dealt.join(likely, group, "left_semi").join(sets, "id").groupBy(*group)
                  .applyInPandas(_compare_groups(similarity), "a long, b long"), "group_links")
    tied = components(found.select(F.col("node").alias("a"), F.col("component").alias("b"))
                      .union(more))

    rep = classes.select(*[F.col(c).alias(f"of_{c}") for c in SAME], F.col("id"))
    final = rep.join(tied, F.col("id") == F.col("node"), "left").select(
        "of_k1", "of_k2", "of_n_shingles", F.coalesce("component", "id").alias("component"))
    return described.join(final, [
        F.col(c) == F.col(f"of_{c}") for c in SAME] + [F.col("doc_id").isNotNull()], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
