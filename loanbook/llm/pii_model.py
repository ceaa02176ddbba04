"""Gradient-boosted trees that estimate the probability that a candidate span is PII.

Spark ML fits the trees, and a logistic regression on held-out examples calibrates their margins
(Platt scaling). The model is then exported as plain data and evaluated by a SQL expression over
each document's array of candidates, so scoring needs neither a UDF nor a shuffle.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.llm.pii_candidates import candidates
from loanbook.llm.pii_examples import generate_seed_examples
from loanbook.llm.span_columns import let
from loanbook.llm.texts import text_or_empty
from loanbook.storage.scratch import materialize

MAX_EXAMPLES = 50_000
_NODES_SCHEMA = (
    "array<struct<feature: int, cut: double, left: int, right: int, value: double>>"
)
_seed_model_cache: dict[str, "PiiModel"] = {}


@dataclass(frozen=True)
class PiiModel:
    """A calibrated tree ensemble, stored as a flat list of ``nodes`` where leaves point to themselves."""

    nodes: list[dict]
    roots: list[int]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: Column) -> Column:
        def sum_tree_scores(nodes: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = features[node["feature"]] <= node["cut"]
                return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                levels = F.array_repeat(F.lit(0), self.depth)
                return acc + F.aggregate(levels, nodes[root], descend)["value"]

            return F.aggregate(F.lit(self.roots), F.lit(0.0), add_tree_score)

        return let(
            F.from_json(F.lit(json.dumps(self.nodes)), _NODES_SCHEMA), sum_tree_scores
        )

    def probability(self, features: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * self.margin(features) + self.intercept)))


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_trees: int = 12,
    max_depth: int = 6,
) -> PiiModel:
    """Fit a model on ``text`` and its annotated ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` texts are sampled by hash, and a quarter of them are held out for
    calibration. A candidate is labelled positive if an annotated span of the same kind contains it.
    """
    sample = examples.select(text_or_empty().alias("text"), "spans")
    sample = materialize(sample.orderBy(F.xxhash64("text")).limit(max_examples))
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == F.col("kind"))
        & (span["start"] <= F.col("start"))
        & (F.col("end") <= span["end"]),
    )
    labelled = materialize(
        sample.select("*", F.inline(candidates(F.col("text")))).select(
            "features",
            F.coalesce(is_positive, F.lit(False)).cast("double").alias("label"),
            (F.crc32("text") % 4 == 0).alias("held_out"),
        )
    )
    if labelled.select("label", "held_out").distinct().count() < 4:
        raise InvalidSource(
            "too few examples with, or without, personal data to fit a model"
        )

    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=0,
    )
    training = labelled.filter("NOT held_out").withColumn(
        "features", array_to_vector("features")
    )
    gbt_model, nodes = classifier.fit(training), []
    roots = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), weight, nodes)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    ]
    margin = array_to_vector(
        F.array(PiiModel(nodes, roots, max_depth).margin(F.col("features")))
    )
    margins = labelled.filter("held_out").select("label", margin.alias("features"))
    calibrator = LogisticRegression(maxIter=15, regParam=1e-4).fit(margins)
    return PiiModel(
        nodes, roots, max_depth, float(calibrator.coefficients[0]), calibrator.intercept
    )


def get_seed_model(spark: SparkSession) -> PiiModel:
    """Return the model fitted on the built-in examples, cached per Spark application."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _seed_model_cache:
        _seed_model_cache[app_id] = fit_pii_model(generate_seed_examples(spark))
    return _seed_model_cache[app_id]


def _parse_tree(lines: Iterator[str], weight: float, nodes: list[dict]) -> int:
    """Parse the next subtree of a Spark ML debug string into ``nodes`` and return its root index."""
    node_index, line = len(nodes), next(lines)
    node = {
        "feature": 0,
        "cut": 0.0,
        "left": node_index,
        "right": node_index,
        "value": 0.0,
    }
    nodes.append(node)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        node.update(feature=int(split[1]), cut=float(split[2]))
        node["left"] = _parse_tree(lines, weight, nodes)
        next(lines)
        node["right"] = _parse_tree(lines, weight, nodes)
    else:
        node["value"] = weight * float(line.split("Predict:")[1])
    return node_index
