"""A quality classifier made of sparse rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root becomes a rule, a conjunction of bounds on statistics. A logistic model
with a lasso penalty weighs the rules and drops most of them; the rest is
compiled into one Spark column expression that scores any number of texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored

STATISTICS = ("words", "word_length", "upper", "digits", "newlines", "marks", "symbols", "exclaims",
              "bars", "distinct_words", "compressed", "sentence_words")
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@\\^_`{}~[]|", np.uint8)
MARKS = np.frombuffer(b".,;:!?'\"()-", np.uint8)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """Numbers that describe a text as a whole, in the order of STATISTICS.

    All but ``words`` are shares or means, so that they compare across
    lengths. Null and empty texts give zeros.
    """
    if not text:
        return (0.0,) * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    n = len(raw)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = text.split()
    letters = int(seen[65:91].sum() + seen[97:123].sum()) or 1
    ends = int(seen[33] + seen[46] + seen[63]) or 1
    count = len(words) or 1
    # repetition is judged per stretch, so that a long text does not look repetitive
    stretches = [words[i:i + 200] for i in range(0, len(words), 200)] or [[]]
    distinct = sum(len(set(s)) for s in stretches) / count
    return (float(len(words)), len(text) / count, seen[65:91].sum() / letters,
            seen[48:58].sum() / n, seen[10] / n, seen[MARKS].sum() / n, seen[SYMBOLS].sum() / n,
            seen[33] / n, seen[124] / n, distinct, len(zlib.compress(raw, 1)) / n, len(words) / ends)


def statistics(text: Column) -> Column:
    """The statistics of every text in a column, as a struct."""
    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS),
                               dtype="float64")

    return measure(text)


@dataclass(frozen=True)
class Rule:
    """Bounds (statistic, above, limit) that must all hold."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, of: str) -> Column:
        held = F.lit(True)
        for name, above, limit in self.bounds:
            value = F.col(f"{of}.{name}")
            held = held & ((value > limit) if above else (value <= limit))
        return held


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` gives the chance of label 1."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...] = field(default=())

    def score(self, of: str) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(rule.column(of), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


@dataclass(frozen=True)
class Training:
    """max_rows bounds the labelled rows the model is fitted on; the sample
    depends on the ids alone."""

    max_rows: int = 20_000
    trees: int = 24
    depth: int = 3
    penalty: float = 0.0005
    seed: int = 11


def tree_rules(forest) -> list[Rule]:
    """Every path from a root to a node below it, once."""
    rules: dict[tuple, None] = {}

    def walk(node, bounds: tuple) -> None:
        if bounds:
            rules[tuple(sorted(bounds))] = None
        if node.subtreeDepth():
            split = node.split()
            name, limit = STATISTICS[split.featureIndex()], float(split.threshold())
            walk(node.leftChild(), (*bounds, (name, False, limit)))
            walk(node.rightChild(), (*bounds, (name, True, limit)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return [Rule(bounds) for bounds in rules]


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
              training: Training = Training()) -> RuleModel:
    """Fit rules on the texts of labelled documents (doc_id, text).

    Rows with a null id or label are left out, repeated labels count once.
    With labels of one kind only, or none, every text gets their smoothed mean.
    """
    marked = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
              .dropna().distinct())
    total = marked.count()
    share = min(1.0, training.max_rows / max(total, 1))
    draw = F.pmod(F.xxhash64(F.lit(training.seed), "doc_id"), F.lit(1_000_000))
    chosen = marked.where(draw < round(share * 1_000_000))
    texts = docs.select(F.col("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    rows = stored(texts.select("label", statistics(F.col("text")).alias("s")), "quality_sample")
    kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        ones, n = kinds.get(1.0, 0), sum(kinds.values())
        return RuleModel(float(np.log((ones + 1) / (n - ones + 1))))

    flat = rows.select("label", *[F.col(f"s.{n}").alias(n) for n in STATISTICS])
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=training.trees, maxDepth=training.depth,
                                    minInstancesPerNode=5, seed=training.seed,
                                    featureSubsetStrategy="onethird").fit(inputs.transform(flat))
    rules = tree_rules(forest)
    if not rules:
        return RuleModel(float(np.log((kinds.get(1.0, 0) + 1) / (kinds.get(0.0, 0) + 1))))
    fired = rows.select("label", *[r.column("s").cast("double").alias(f"rule{i}")
                                   for i, r in enumerate(rules)])
    assembled = stored(VectorAssembler(inputCols=fired.columns[1:], outputCol="features")
                       .transform(fired).select("label", "features"), "quality_rules")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=training.penalty, maxIter=60,
                               standardization=False).fit(assembled)
    return RuleModel(float(lasso.intercept), tuple(
        (float(w), rule) for w, rule in zip(lasso.coefficients, rules) if abs(w) > 1e-9))


def scored(docs: DataFrame, model: RuleModel, text: str = "text",
           score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every text, empty ones included.

    An existing column of the score's name is replaced.
    """
    row = F.struct(*[F.col(c) for c in docs.columns if c != score]).alias("row")
    return (docs.select(row, statistics(F.col(text)).alias("statistics"))
            .select("row.*", model.score("statistics").alias(score)))
