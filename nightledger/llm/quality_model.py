"""A text quality classifier as a sparse ensemble of rules.

Small decision trees are grown on labelled texts. Each path from a root to a
node is a rule: a conjunction of limits on text statistics. A logistic
regression with an L1 penalty keeps few of the rules and gives them weights, and
the result is compiled into one Spark column expression that scores any table of
statistics.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.quality_rules import TextStatistics
from nightledger.llm.words import pieces

#: The model is fitted on about so many labelled texts at most, drawn at random. All texts are scored.
TRAINING_TEXTS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

#: Shares are per word, or per letter for capitals. Different words are those that none of the hundred before them equals.
STATISTICS = ("words", "symbols", "stress", "capitals", "repeats", "different_words", "repeated_lines", "word_length", "line_length")


@dataclass(frozen=True)
class WeightedRule:
    """Adds ``weight`` to a text's log-odds if each (statistic, is above, limit) holds."""

    limits: tuple[tuple[str, bool, float], ...]
    weight: float

    def holds(self) -> Column:
        return reduce(and_, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in self.limits))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[WeightedRule, ...]

    def score(self) -> Column:
        """The chance of a good text, 0 to 1, from columns named as in STATISTICS."""
        odds = reduce(add, (F.when(rule.holds(), rule.weight).otherwise(0.0) for rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def text_statistics(docs: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key`` and a column for each of STATISTICS, over whole texts; all are 0 for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                t = TextStatistics(piece.column("text"))
                words, lines = np.maximum(t.count, 1), np.maximum(t.n_lines, 1)
                shares = (np.log1p(t.count), t.n_symbols / words, t.n_stress / words, t.n_capitals / np.maximum(t.n_capitals + t.n_small, 1), t.n_repeat_words / words,
                          t.n_new_words / words, t.n_dup_lines / lines, t.word_chars / words, np.log1p(t.count / lines))
                yield pa.RecordBatch.from_arrays([piece.column("key"), *(pa.array(x, pa.float64()) for x in shares)], ["key", *STATISTICS])

    rows = docs.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{x} double" for x in STATISTICS)
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def tree_rules(description: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """The paths to all nodes of a fitted forest, from its text form."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if re.match(r" *Tree \d+", line):
            path = []
        elif found:
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, STATISTICS[int(found[2])], found[3] == ">", float(found[4]))]
            tightest: dict[tuple[str, bool], float] = {}
            for _, name, above, limit in path:
                known = tightest.get((name, above), limit)
                tightest[name, above] = max(known, limit) if above else min(known, limit)
            rules.add(tuple(sorted((name, above, limit) for (name, above), limit in tightest.items())))
    return rules


def fit_rules(examples: DataFrame, training_texts: int = TRAINING_TEXTS) -> RuleEnsemble:
    """Fit an ensemble to rows with the columns of STATISTICS and ``label`` (0 or 1; others are left out).

    Without examples of both labels, the ensemble has no rules and scores all
    texts alike, by the share of label 1 with one example of either label added.
    """
    known = examples.where(F.col("label").isin(0, 1)).select(F.col("label").cast("double").alias("label"), *STATISTICS)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return RuleEnsemble(math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)), ())
    sample = known.sample(min(1.0, training_texts / total), 11).withColumn("features", array_to_vector(F.array(*STATISTICS))).cache()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=3).fit(sample)
    paths = sorted(tree_rules(forest.toDebugString))
    if not paths:
        sample.unpersist()
        return RuleEnsemble(math.log(counts[1.0] / counts[0.0]), ())
    holds = array_to_vector(F.array(*(WeightedRule(path, 1.0).holds().cast("double") for path in paths)))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, featuresCol="holds").fit(sample.select("label", holds.alias("holds")))
    sample.unpersist()
    rules = tuple(WeightedRule(path, float(w)) for path, w in zip(paths, model.coefficients.toArray()) if w)
    return RuleEnsemble(float(model.intercept), rules)


def score_texts(statistics: DataFrame, ensemble: RuleEnsemble, key: str = "doc_id") -> DataFrame:
    """``key`` and the text's score, for each row of :func:`text_statistics`."""
    return statistics.select(key, ensemble.score().alias("score"))
