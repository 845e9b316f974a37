"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Within it, each document is due a
number of copies in proportion to its importance, up to a limit, such that
the words due add up to the target. The whole copies among them are certain.
The remaining fraction is the document's inclusion probability for one further
copy, which goes to an order sample: each document draws random odds, divides
them by its inclusion odds, and the lowest ranks win until the source's
remaining words are used up.

Importances are rounded to classes, so what a source's documents are due follows from
sums per class. The cut of each source is found from sums per slice of the rank
scale, so no source is ever gathered or sorted in one task. Applying the cuts
needs one row per source and class, and texts never cross a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.storage import stored
from cumulus.operators.joins import checked_broadcast

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """How sources are weighed.

    weights: given to the sources in code point order (null last), repeating.
    max_copies: of a document; a target never exceeds this many times its source's words.
    share: words the mix takes in all, as a share of all words.
    damping: a document's importance falls with this power of its words, so that a
    few very long documents do not fill a source's part; 0 treats all alike.
    classes: of importance, for each doubling of it.
    slice_rows: documents a slice of the rank scale holds on average.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    max_copies: int = 3
    share: float = 1.0
    damping: float = 0.25
    classes: int = 8
    seed: int = 7
    slice_rows: int = 2000
    max_broadcast_sources: int = 100_000


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size, ...).

    Targets follow the weights and stop at ``max_copies`` times the source's
    size; the excess is shared out again by weight. That fixed point is
    ``min(cap, level * weight)``: sources fill up in order of cap by weight,
    and ``level`` is the highest value that the remaining words per remaining
    weight reach on the way.
    """
    by_code = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    return (
        sources
        .withColumn("place", F.row_number().over(by_code) - 1)
        .withColumn("weight", F.get(weights, F.col("place") % len(plan.weights)))
        .withColumn("cap", F.col("source_size") * float(plan.max_copies))
        .withColumn("all_words", F.sum("source_size").over(everyone) * float(plan.share))
        .withColumn("used", F.sum("cap").over(filling) - F.col("cap"))
        .withColumn("open_weight", F.sum("weight").over(
            filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("all_words") - F.col("used")) / F.col("open_weight"))
                    .over(everyone))
        .withColumn("target", F.greatest(
            F.lit(0.0), F.least(F.col("cap"), F.col("level") * F.col("weight"))))
        .drop("place", "weight", "cap", "all_words", "used", "open_weight", "level"))


def random_odds(key: list[Column], seed: int) -> Column:
    """u / (1 - u) for a u in (0, 1) that depends on the key alone."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return u / (1 - u)


def importance_class(size: Column, importance: Column, plan: MixPlan) -> Column:
    """The class of a document's importance; null for those to leave out."""
    given = importance.cast("double")
    exponent = F.log2(given) - plan.damping * F.log2(F.greatest(size, F.lit(1)).cast("double"))
    return F.when((given > 0) & (given < float("inf")), F.round(exponent * plan.classes).cast("int"))


def copies_due(classes: DataFrame, plan: MixPlan) -> DataFrame:
    """Adds ``due`` to one row per source and class (source, class, class_size,
    target): the copies of each document, whole and in part.

    It is ``min(max_copies, level * importance)``. Classes reach the limit in
    order of importance, so ``level`` is the highest value that the
    remaining words per remaining weight reach on the way.
    """
    falling = Window.partitionBy("source").orderBy(F.col("class").desc())
    most = float(plan.max_copies)
    return (
        classes
        .withColumn("importance", F.pow(F.lit(2.0), F.col("class") / plan.classes))
        .withColumn("used", most * (F.sum("class_size").over(falling) - F.col("class_size")))
        .withColumn("open", F.sum(F.col("class_size") * F.col("importance")).over(
            falling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(
            F.col("open") > 0, (F.col("target") - F.col("used")) / F.col("open")))
            .over(Window.partitionBy("source")))
        .withColumn("due", F.greatest(F.lit(0.0), F.least(
            F.lit(most), F.coalesce(F.col("level") * F.col("importance"), F.lit(0.0)))))
        .drop("importance", "used", "open", "level"))


def source_cuts(docs: DataFrame, plan: MixPlan, source: str, text: str, key: list[str],
                importance: str | None) -> DataFrame:
    """One row per source and class of importance: the source's size and target,
    certain copies, inclusion odds of a further copy, the source's last rank that gets
    one, and one rank beyond it whose document fills the rest best."""
    given = F.col(importance) if importance else F.lit(1.0)
    counted = docs.select(  # a step of its own, so that words are counted once
        F.col(source).alias("source"), word_count(F.col(text)).alias("size"), given.alias("given"),
        random_odds([F.col(c) for c in key], plan.seed).alias("odds"))
    narrow = stored(counted.select("source", "size", "odds", importance_class(
        F.col("size"), F.col("given"), plan).alias("class")), "mix_sizes")
    per_class = stored(narrow.groupBy("source", "class").agg(
        F.sum("size").alias("class_size"), F.count("*").alias("n_docs")), "mix_classes")
    targets = source_targets(
        per_class.groupBy("source").agg(F.sum("class_size").alias("source_size")), plan)
    one_source = Window.partitionBy("source")
    further = F.col("n_docs") * F.col("part")
    left_out = F.col("class").isNull()
    with_target = per_class.withColumnRenamed("source", "of").join(
        targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    classes = stored(
        copies_due(with_target.where(~left_out), plan)
        .unionByName(with_target.where(left_out).withColumn("due", F.lit(0.0)))
        .withColumn("whole", F.floor(F.col("due") + 1e-9))
        .withColumn("part", F.greatest(F.col("due") - F.col("whole"), F.lit(0.0)))
        .withColumn("inclusion", F.when(F.col("part") > 0, F.col("part") / (1 - F.col("part"))))
        .withColumn("rest", F.col("target") - F.sum(F.col("whole") * F.col("class_size")).over(one_source))
        # typical inclusion odds and number of slices of the source's order sample
        .withColumn("typical", F.sum(further).over(one_source)
                    / F.sum(F.col("n_docs") - further).over(one_source))
        .withColumn("slices", F.ceil(F.sum("n_docs").over(one_source) / plan.slice_rows)),
        "mix_due")

    place = F.col("rank") * F.col("typical")  # about as evenly spread as the random odds
    ranked = (
        narrow.withColumnsRenamed({"source": "of", "class": "in"})
        .join(checked_broadcast(classes.where("inclusion is not null"), plan.max_broadcast_sources),
              F.col("of").eqNullSafe(F.col("source")) & (F.col("in") == F.col("class")))
        .withColumn("rank", F.col("odds") / F.col("inclusion"))
        .withColumn("slice", F.floor(place / (1 + place) * F.col("slices")))
        .select("source", "slice", "rank", "size", "rest"))
    slices = (ranked.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("before", F.sum("slice_size").over(
                  Window.partitionBy("source").orderBy("slice")) - F.col("slice_size"))
              .withColumnsRenamed({"source": "s", "slice": "k"}))
    in_slice = Window.partitionBy("source", "slice")
    chosen = (
        ranked.join(slices, F.col("source").eqNullSafe(F.col("s"))
                    & (F.col("slice") == F.col("k")))
        .where(F.col("before") <= F.col("rest"))
        # equal ranks are equal documents: a range frame takes or leaves them together
        .withColumn("upto", F.col("before") + F.sum("size").over(
            in_slice.orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("taken", F.col("upto") <= F.col("rest"))
        .withColumn("gap", F.col("rest") - F.coalesce(
            F.max(F.when(F.col("taken"), F.col("upto"))).over(in_slice), F.col("before")))
        .withColumn("miss", F.abs(F.col("gap") - F.col("size"))))
    last = F.col("before") + F.col("slice_size") > F.col("rest")  # the slice the cut falls in
    cuts = chosen.groupBy("source").agg(
        F.max(F.when(F.col("taken"), F.col("rank"))).alias("cut"),
        F.min(F.when(last & ~F.col("taken") & (F.col("miss") < F.col("gap")),
                     F.struct("miss", "rank")))["rank"].alias("filler"))
    cuts = cuts.withColumnRenamed("source", "s")
    return stored(classes.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "class", "source_size", "target", "whole", "inclusion", "cut", "filler"), "mix_cuts")


def with_copies(docs: DataFrame, plan: MixPlan = MixPlan(), *, source: str = "source",
                text: str = "text", key: tuple[str, ...] = ("doc_id", "text"),
                importance: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``mix``: size (its words), source_size,
    target and copies.

    ``copies`` says how often the mix takes the document (0 to ``max_copies``).
    ``importance`` may name a column of positive numbers that the copies a document
    is due are proportional to, beside the plan's damping; documents with any other
    value are left out.

    Null texts hold no words; null sources form one source. Documents equal in
    all of ``key`` are decided together. The draw depends on the key alone, so
    reruns agree. An existing column ``mix`` is replaced.
    """
    cuts = source_cuts(docs, plan, source, text, list(key), importance)
    row = F.struct(*[F.col(c) for c in cuts.columns]).alias("_cut")
    docs = docs.withColumn("_mix_size", word_count(F.col(text)))
    own = importance_class(docs["_mix_size"], docs[importance] if importance else F.lit(1.0), plan)
    joined = docs.join(checked_broadcast(cuts.select(row), plan.max_broadcast_sources),
                       docs[source].eqNullSafe(F.col("_cut.source"))
                       & own.eqNullSafe(F.col("_cut.class")), "left")
    rank = random_odds([docs[c] for c in key], plan.seed) / F.col("_cut.inclusion")
    further = F.coalesce(rank <= F.col("_cut.cut"), F.lit(False)) \
        | F.coalesce(rank == F.col("_cut.filler"), F.lit(False))
    return joined.withColumn("mix", F.struct(
        F.col("_mix_size").alias("size"), F.col("_cut.source_size").alias("source_size"),
        F.col("_cut.target").alias("target"),
        (F.col("_cut.whole") + further.cast("long")).alias("copies"))).drop("_cut", "_mix_size")


def mixed(docs: DataFrame, plan: MixPlan = MixPlan(), **columns) -> DataFrame:
    """The mix itself: each document as often as it is taken, same columns."""
    kept = with_copies(docs, plan, **columns).where(F.col("mix.copies") > 0)
    return (kept.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
            .select(*docs.columns))
