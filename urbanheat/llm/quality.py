"""Text quality by a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root
to a node is a rule, a conjunction of bounds on statistics. A logistic regression
with an L1 penalty gives most rules no weight; the rest become one Spark column
expression, so scoring needs neither the model nor Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanheat.llm.common import SPACE, settled, without

#: Labelled texts used for training at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 24, 3, 0.001


def text_statistics(text: Column) -> dict[str, Column]:
    """What the rules may ask about a text; null counts as empty, shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, f"[{SPACE}]+")
    chars = F.greatest(F.length(text), F.lit(1))

    def share(unwanted: str) -> Column:
        return F.length(F.regexp_replace(text, unwanted, "")) / chars

    return {
        "log_words": F.log1p(F.size(words)),
        "chars_per_word": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "capitals": share("[^A-Z]+"),
        "digits": share("[^0-9]+"),
        "marks": share(r"[\p{L}\p{N}\s.,]+"),
    }


@dataclass(frozen=True)
class Rule:
    """Bounds (statistic, above, up to) that all hold, and what they add to the log-odds."""

    bounds: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        met = F.lit(True)
        for name, above, upto in self.bounds:
            if above > -math.inf:
                met &= F.col(name) > above
            if upto < math.inf:
                met &= F.col(name) <= upto
        return met


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of good quality, from the columns of ``text_statistics``."""
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds += F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_rules(node, names: list[str], bounds: dict[str, tuple[float, float]] | None = None) -> set[Rule]:
    """The rules of all paths below ``node`` (a node of a fitted Spark tree)."""
    bounds = bounds or {}
    found = {Rule(tuple((name, *bounds[name]) for name in sorted(bounds)))} if bounds else set()
    if node.subtreeDepth():
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        above, upto = bounds.get(name, (-math.inf, math.inf))
        found |= tree_rules(node.leftChild(), names, bounds | {name: (above, min(upto, threshold))})
        found |= tree_rules(node.rightChild(), names, bounds | {name: (max(above, threshold), upto)})
    return found


def fit_rules(examples: DataFrame, seed: int = 7) -> RuleEnsemble:
    """Fits an ensemble on ``examples``: ``label`` (0 or 1) and the statistics.

    Examples of one label only, or none, give an ensemble without rules that
    scores the smoothed share of label 1.
    """
    names = [c for c in examples.columns if c != "label"]
    total, good = examples.agg(F.count("*"), F.sum("label")).first()
    good = good or 0
    if good in (0, total):
        return RuleEnsemble(math.log((good + 1) / (total - good + 1)), ())
    data = examples.select(F.col("label").cast("double"), *names, array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed).fit(data)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode"), names) for tree in forest.trees)), key=lambda rule: rule.bounds)
    held = data.select("label", array_to_vector(F.array(*(rule.holds().cast("double") for rule in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(held)
    weighted = tuple(Rule(rule.bounds, float(w)) for rule, w in zip(rules, lasso.coefficients) if w)
    return RuleEnsemble(float(lasso.intercept), weighted)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learns from ``labels`` (``doc_id``, ``label``) and the texts they name, from
    ``rows`` labels at most, chosen by a hash of their ids. Null labels and ids
    are left out; an id labelled twice counts once, with its larger label."""
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = settled(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    statistics = [column.alias(name) for name, column in text_statistics(F.col("text")).items()]
    return fit_rules(settled(texts.select("label", *statistics)).coalesce(8))  # few rows; the corpus is read by all tasks


def with_quality(documents: DataFrame, model: RuleEnsemble, name: str = "score") -> DataFrame:
    """``documents`` with their quality from 0 to 1 as column ``name``, which replaces
    a column of that name. Null and empty texts are scored like any other."""
    statistics = F.struct(*(column.alias(key) for key, column in text_statistics(F.col("text")).items()))
    kept = F.struct(*without(documents, name))
    # inline() keeps a later filter on the score from computing the statistics once for every rule
    rows = documents.select(kept.alias("row"), F.inline(F.array(statistics)))
    return rows.select("row.*", model.score().alias(name))
