"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length one and dealt into inverted lists around coarse
centroids. Within a list, each vector is kept as codes of its residual, one
per subspace, with the length of what the codes miss. A query looks up its
distances to all codes in small tables. A code's distance less its known error never
exceeds the true one, so this pruning is safe; what is left is compared exactly, in
double precision.

A query probes every list whose cell comes within a margin of it. Half the reach
always suffices: the way between two linked vectors crosses the border of their cells,
so one of them is that near to it and finds the other. Most links need far less, so
the margin is measured: some vectors are searched exactly among all, and it is set to
cover all of their links with room to spare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import components, local_roots
from cumulus.llm.storage import stored


@dataclass(frozen=True)
class IndexPlan:
    """sample: vectors the centroids and codebooks are fitted on, at most.
    list_size: vectors wanted per list; max_lists bounds the centroids.
    subspaces, codes: size of the codebooks. block: vectors compared per task. probes: vectors searched exactly to
    measure the margin, which is ``room`` times what their links need; with fewer than
    ``least_links`` links it stays at half the reach."""

    sample: int = 20_000
    list_size: int = 400
    max_lists: int = 4096
    subspaces: int = 8
    codes: int = 32
    block: int = 4000
    probes: int = 1000
    least_links: int = 100
    room: float = 4.0
    seed: int = 5


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Index of the nearest centroid of every point."""
    out = np.empty(len(points), np.int64)
    half = (centroids ** 2).sum(1) / 2
    for i in range(0, len(points), 4096):
        out[i:i + 4096] = (half - points[i:i + 4096] @ centroids.T).argmin(1)
    return out


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    k = min(k, len(points))
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        of = nearest(points, centroids)
        sizes = np.bincount(of, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, of, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


@dataclass(frozen=True)
class Index:
    centroids: np.ndarray  # lists x dimensions
    books: list[np.ndarray]  # per subspace: codes x its dimensions
    cuts: list[int]  # where subspaces begin, and the end
    margin: float  # how far probes go across a cell border

    def to_cells(self, points: np.ndarray) -> np.ndarray:
        """How far each point is from the border between its own cell and each other one."""
        norms = (self.centroids ** 2).sum(1)
        far = norms - 2 * points @ self.centroids.T
        own = far.argmin(1)
        gap = np.maximum(0, norms + norms[own][:, None]
                         - 2 * self.centroids[own] @ self.centroids.T) ** 0.5
        return (far - far.min(1)[:, None]) / np.maximum(2 * gap, 1e-12)

    def near(self, points: np.ndarray) -> np.ndarray:
        """Whether each list's cell begins within the margin of each point."""
        return self.to_cells(points) <= self.margin + 1e-9

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and the length of what they miss."""
        parts = [residuals[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]
        codes = np.stack([nearest(p, book) for p, book in zip(parts, self.books)], 1)
        missed = sum(((p - book[c]) ** 2).sum(1)
                     for p, book, c in zip(parts, self.books, codes.T))
        return codes, missed ** 0.5

    def distances(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from queries (less the list's centroid) to coded vectors."""
        total = np.zeros((len(queries), len(codes)))
        for a, b, book, c in zip(self.cuts, self.cuts[1:], self.books, codes.T):
            table = ((queries[:, None, a:b] - book[None]) ** 2).sum(2)
            total += table[:, c]
        return total ** 0.5


def fit_index(sample: np.ndarray, n_vectors: int, reach: float, plan: IndexPlan) -> Index:
    rng = np.random.default_rng(plan.seed)
    k = int(np.clip(n_vectors // plan.list_size, 1, plan.max_lists))
    centroids = k_means(sample, k, rng)
    residuals = sample - centroids[nearest(sample, centroids)]
    cuts = np.linspace(0, sample.shape[1], min(plan.subspaces, sample.shape[1]) + 1).astype(int)
    books = [k_means(residuals[:, a:b], plan.codes, rng) for a, b in zip(cuts, cuts[1:])]
    return Index(centroids, books, cuts.tolist(), reach / 2)


def _unit(vectors: pd.Series) -> np.ndarray:
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    points /= np.abs(points).max(1)[:, None]  # keeps very large and small values finite
    return points / (points ** 2).sum(1)[:, None] ** 0.5


def measured_margin(vectors: DataFrame, index: Index, probes: np.ndarray, at_least: float,
                    plan: IndexPlan) -> float:
    """The margin that covers all links between the probes and the column ``v``."""
    from_probes, own = index.to_cells(probes), nearest(probes, index.centroids)

    def need(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most, links = 0.0, 0
        for batch in batches:
            for i in range(0, len(batch), 1000):
                points = _unit(batch["v"].iloc[i:i + 1000])
                cosine = points @ probes.T
                a, b = np.nonzero((cosine >= at_least) & (cosine < 1 - 1e-12))
                if len(a):
                    # either vector of a link may find the other
                    needed = np.minimum(index.to_cells(points)[a, own[b]],
                                        from_probes[b, nearest(points, index.centroids)[a]])
                    most, links = max(most, float(needed.max())), links + len(a)
        yield pd.DataFrame({"most": [most], "links": [links]})

    most, links = vectors.select("v").mapInPandas(need, "most double, links long").agg(
        F.max("most"), F.sum("links")).first()
    return min(index.margin, plan.room * most) if (links or 0) >= plan.least_links else index.margin


def linked_vectors(vectors: DataFrame, at_least: float = 0.9, key: str = "vec_id",
                   vector: str = "embedding", plan: IndexPlan = IndexPlan()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when the cosine of their vectors reaches ``at_least``. Equal
    vectors are compared once and counted as often as they occur. Null or zero
    vectors, vectors with null or non-finite parts, and vectors of another
    length than most link with nothing; so do rows with a null key. Every row of
    a repeated key is judged by its own vector.
    """
    kind = vectors.schema[vector].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    value = F.col(vector).cast(kind)
    sound = (value.isNotNull() & (F.size(value) > 0) & F.col(key).isNotNull()
             & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists(value, lambda x: x != 0))
    sound_rows = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), value.alias("v"))
    classes = stored(sound_rows.groupBy("v").agg(F.min("id").alias("rep"),
                                                 F.count("*").alias("copies")), "vectors")
    length = classes.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    every = vectors.select(F.col(key).alias(key), F.when(sound, value).alias("v"))
    if length is None:
        return every.select(key, F.lit(0).cast("long").alias("n_links"),
                            F.col(key).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    same = classes.where(F.size("v") == length["n"])
    chance = min(1.0, plan.sample / length["count"])
    sample = same.where(F.pmod(F.xxhash64("rep", F.lit(plan.seed)), F.lit(10 ** 6))
                        < round(chance * 10 ** 6)).select("v").orderBy(F.xxhash64("v")) \
        .limit(plan.sample).toPandas()["v"]
    reach = float(np.sqrt(max(0.0, 2 - 2 * at_least))) + 1e-7
    fitted = _unit(sample if len(sample) else same.limit(1).toPandas()["v"])
    index = fit_index(fitted, length["count"], reach, plan)
    index = replace(index, margin=measured_margin(same, index, fitted[:plan.probes], at_least, plan))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.iloc[i:i + 500]
                points = _unit(some["v"])
                own = nearest(points, index.centroids)
                at, lists = np.nonzero(index.near(points))
                rows = some.iloc[at].reset_index(drop=True)
                yield pd.DataFrame({"list": lists, "own": own[at], "rep": rows["rep"],
                                    "copies": rows["copies"], "v": rows["v"]})

    placed = stored(same.mapInPandas(
        place, f"list long, own long, rep long, copies long, v {kind}"), "lists") \
        .withColumn("member", F.col("list") == F.col("own"))
    # lists too large for one task are cut: every block of members meets every block of queries
    sizes = placed.groupBy("list").agg(
        F.ceil(F.sum(F.col("member").cast("long")) / plan.block).alias("member_blocks"),
        F.ceil(F.count("*") / plan.block).alias("query_blocks"))
    slot = lambda n: F.pmod(F.xxhash64("rep"), F.greatest(F.col(n), F.lit(1)))
    all_of = lambda n: F.sequence(F.lit(0).cast("long"), F.greatest(F.col(n), F.lit(1)) - 1)
    with_sizes = placed.join(F.broadcast(sizes), "list")  # one row per list, at most max_lists
    sides = with_sizes.where("member").select(
        "list", slot("member_blocks").alias("m"), F.explode(all_of("query_blocks")).alias("q"),
        F.lit(True).alias("member"), "own", "rep", "copies", "v").union(with_sizes.select(
            "list", F.explode(all_of("member_blocks")).alias("m"), slot("query_blocks").alias("q"),
            F.lit(False), "own", "rep", "copies", "v"))

    def compare(key_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        members, queries = rows[rows["member"]], rows[~rows["member"]]
        if not len(members) or not len(queries):
            return pd.DataFrame({"rep": [], "links": [], "root": []}).astype("int64")
        centre = index.centroids[key_[0]]
        points, asked = _unit(members["v"]), _unit(queries["v"])
        codes, missed = index.encode(points - centre)
        ids, from_ids = members["rep"].to_numpy(), queries["rep"].to_numpy()
        copies, from_copies = members["copies"].to_numpy(), queries["copies"].to_numpy()
        from_lists, member_probes = queries["own"].to_numpy(), index.near(points)
        links, back = np.zeros(len(queries), np.int64), np.zeros(len(members), np.int64)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(0, len(queries), 512):
            some = asked[i:i + 512]
            a, b = np.nonzero(index.distances(some - centre, codes) - missed <= reach)
            for j in range(0, len(a), 100_000):
                p, q = a[j:j + 100_000], b[j:j + 100_000]
                real = (np.einsum("ij,ij->i", some[p], points[q]) >= at_least) \
                    & (from_ids[p + i] != ids[q])
                p, q = p[real] + i, q[real]
                np.add.at(links, p, copies[q])
                # a member that does not probe the query's list would not count the link
                alone = ~member_probes[q, from_lists[p]]
                np.add.at(back, q[alone], from_copies[p[alone]])
                left.append(p)
                right.append(q)
        nodes, where = np.unique(np.concatenate([from_ids, ids]), return_inverse=True)
        roots = local_roots(where[np.concatenate(left)],
                            where[np.concatenate(right) + len(from_ids)], len(nodes))
        total = np.zeros(len(nodes), np.int64)
        np.add.at(total, where, np.concatenate([links, back]))
        # links counted in another group still tie their vectors here
        tied = np.flatnonzero((total > 0) | (roots != np.arange(len(nodes))))
        return pd.DataFrame({"rep": nodes[tied], "links": total[tied], "root": nodes[roots[tied]]})

    found = stored(sides.groupBy("list", "m", "q").applyInPandas(
        compare, "rep long, links long, root long"), "vector_links")
    of = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    result = (classes.join(counts, "rep", "left").join(of, F.col("rep") == F.col("node"), "left")
              .select(F.col("v").alias("w"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                      .alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    return every.join(result, F.col("v") == F.col("w"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col(key).cast("long")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col(key), F.lit(True)).alias("kept"))
