"""Quality scores from a sparse ensemble of rules.

Small trees over text statistics are grown on labelled documents. Every path from
a root is a rule, a conjunction of thresholds. A logistic regression with a lasso
penalty keeps few rules, and the kept ones become one Spark column expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrflow.llm.language import in_share

# Labelled documents learned from at most (about; chosen by hash of the text).
TRAINING_DOCUMENTS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002

Rule = tuple[tuple[int, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, each one pass in generated code. Null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / size

    return {
        "log_length": F.log1p(F.length(text).cast("double")),
        "spaces": share(" \t\n"),
        "line_breaks": share("\n"),
        "stops": share(".,;:"),
        "marks": share("!?"),
        "symbols": share("#$%&*+=@^~<>\\/_"),
        "bars": share("|{}[]"),
        "digits": share("0123456789"),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        # Repeated text compresses: distinct words against all words.
        "distinct_words": F.size(F.array_distinct(F.split(text, " "))) / F.size(F.split(text, " ")),
    }


def _paths(node, above: Rule = ()) -> set[Rule]:
    """The rules of a fitted tree: the conditions on the way to every node below the root."""
    if node.numDescendants() == 0:
        return {above} if above else set()
    split = node.split()
    feature, threshold = split.featureIndex(), split.threshold()
    lower, upper = above + ((feature, True, threshold),), above + ((feature, False, threshold),)
    return ({above} if above else set()) | _paths(node.leftChild(), lower) | _paths(node.rightChild(), upper)


def _holds(rule: Rule, statistics: list[Column]) -> Column:
    tests = [(statistics[f] <= F.lit(t)) if below else (statistics[f] > F.lit(t)) for f, below, t in rule]
    return reduce(lambda a, b: a & b, tests)


class RuleEnsemble:
    """Weighted rules over ``text_statistics`` and the intercept of their logistic sum."""

    def __init__(self, rules: dict[Rule, float], intercept: float):
        self.rules, self.intercept = rules, intercept

    def score(self, statistics: list[Column]) -> Column:
        """Probability of label 1 as a column of the statistics."""
        fired = [F.when(_holds(rule, statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules.items()]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, fired, F.lit(self.intercept))))


def fit_rules(labelled: DataFrame, text_col: str = "text", label_col: str = "label", max_documents: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Learn from rows whose label is 0 or 1. With one label only, every score is its share."""
    rows = labelled.where(F.col(label_col).isin(0, 1))
    rows = rows.where(in_share(text_col, max_documents, rows.count()))
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    table = rows.select(F.col(label_col).cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()]).checkpoint()
    ones, size = table.agg(F.sum("label"), F.count("label")).first()
    prior = ((ones or 0) + 0.5) / (size + 1)
    if not ones or ones == size:
        return RuleEnsemble({}, math.log(prior / (1 - prior)))
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, minInstancesPerNode=5).fit(vectors.transform(table))
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)))
    columns = [F.col(n) for n in names]
    fired = table.select("label", *[_holds(rule, columns).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(fired)
    return RuleEnsemble({r: float(w) for r, w in zip(rules, lasso.coefficients) if w}, float(lasso.intercept))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents plus ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored by their statistics like any other; columns named like
    the two outputs are replaced, all others and repeated rows stay."""
    statistics = {f"_{name}": column for name, column in text_statistics(F.col(text_col)).items()}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted") and c not in statistics]
    measured = docs.select(*kept, *[column.alias(name) for name, column in statistics.items()])
    scored = measured.withColumn("score", ensemble.score([F.col(name) for name in statistics])).drop(*statistics)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
