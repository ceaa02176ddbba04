"""A random forest challenger to the logistic model.

Uses regression trees on the 0/1 label. Spark's classification trees merge leaves that predict the
same class, which loses the ranking when default is the minority class in every leaf.
"""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.models.features import TRAIN, FeatureEncoder, Outcomes, filter_by_period
from loanbook.storage import files

_LOANS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class ForestModel:
    """A random forest with feature subsampling. Predicts ``base_rate`` if it has no trees."""

    encoder: FeatureEncoder
    base_rate: float
    trees: RandomForestRegressionModel | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int = 24, max_depth: int = 6
    ) -> "ForestModel":
        """Fit on the training period only.

        Duplicate examples are aggregated into weighted rows, then partitioned and sorted by value.
        The fit thus depends only on the training loans, not on storage layout or unrelated rows.
        """
        train = filter_by_period(examples, TRAIN)
        encoder = FeatureEncoder.fit(train)
        outcomes = Outcomes.count(train)
        if not outcomes.are_mixed:
            return cls(encoder, outcomes.cautious_rate)
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(outcomes.loans / _LOANS_PER_PARTITION)
        )
        weighted_examples = (
            train.groupBy(
                *alias_columns(
                    values=encoder.array(), label=F.col("is_default").cast("double")
                )
            )
            .count()
            .repartition(num_partitions, "values")
            .sortWithinPartitions("values", "label")
            .withColumn("features", array_to_vector("values"))
        )
        regressor = RandomForestRegressor(
            weightCol="count",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=40,
            featureSubsetStrategy="onethird",
            bootstrap=False,
            seed=0,
        )
        return cls(encoder, outcomes.cautious_rate, regressor.fit(weighted_examples))

    def score(self, loans: DataFrame) -> DataFrame:
        """Add a ``pd`` column. ``loans`` must already have the feature columns."""
        if self.trees is None:
            return loans.withColumn("pd", F.lit(self.base_rate))
        predictions = self.trees.transform(
            loans.withColumn("features", self.encoder.vector())
        )
        return predictions.select(*loans.columns, F.col("prediction").alias("pd"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``model.json`` and the trees into a new folder."""
        if self.trees is not None:
            self.trees.write().session(spark).save(f"{folder}/trees")
        metadata = {"encoder": asdict(self.encoder), "base_rate": self.base_rate}
        files.write_text_file(
            spark, f"{folder}/model.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        metadata = json.loads(files.read_text_file(spark, f"{folder}/model.json"))
        trees = None
        if files.exists(spark, f"{folder}/trees"):
            trees = (
                RandomForestRegressionModel.read()
                .session(spark)
                .load(f"{folder}/trees")
            )
        return cls(FeatureEncoder(**metadata["encoder"]), metadata["base_rate"], trees)
