"""A boosted model on disk, with all it takes to score customers who were not there at fitting.

Besides the trees, a score depends on the mart that the model was fitted to: its velocity
median, its category levels, and the lowest and highest risk in it.  All of this is stored
as one row of a parquet table, so that a customer's score follows from the customer's own
row and the stored model alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.alerts import LEVEL, SCORE, alert_level
from churnlens.operators.boosting import BoostedModel, BoostParams, Tree
from churnlens.operators.prepare import Encoder, design_rows

SCHEMA = """velocity_median double, levels array<struct<column: string, levels: array<string>>>,
    lowest_risk double, highest_risk double,
    nodes array<struct<round: int, node: int, feature: int, threshold: double, leaf_value: double>>"""


@dataclass(frozen=True)
class StoredModel:
    trees: list[Tree]
    velocity_median: float | None
    encoder: Encoder
    lowest_risk: float
    highest_risk: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder ``path``."""
        nodes = []
        for number, tree in enumerate(self.trees):
            nodes += [(number, n, f, cut, None) for n, (f, cut) in tree.splits.items()]
            nodes += [(number, n, None, None, value) for n, value in tree.leaves.items()]
        row = (self.velocity_median, list(self.encoder.levels.items()), self.lowest_risk, self.highest_risk, nodes)
        spark.createDataFrame([row], SCHEMA).write.parquet(path)

    def score(self, mart: DataFrame) -> DataFrame:
        """``(user_id, risk, predicted_risk_score, alert_level)`` of customers with a known age.

        The score is where the risk lies between the lowest and the highest at fitting, so
        it may leave 0 to 1; it is null if these are equal.
        """
        rows = design_rows(mart, self.velocity_median, self.encoder)
        # By position: levels that differ only in case are one column name to Spark.
        features = [f"x{i}" for i in range(len(rows.columns) - 3)]
        model = BoostedModel(features, BoostParams(), self.trees, [], [])
        scored = model.predict(rows.toDF("user_id", *features, "t", "e").drop("t", "e"))
        width = self.highest_risk - self.lowest_risk
        score = (F.col("risk") - F.lit(self.lowest_risk)) / F.lit(width) if width else F.lit(None).cast("double")
        return scored.select("user_id", "risk", score.alias(SCORE)).withColumn(LEVEL, alert_level(F.col(SCORE)))


def load_model(spark: SparkSession, path: str) -> StoredModel:
    row = spark.read.schema(SCHEMA).parquet(path).first()
    trees = [Tree() for _ in range(1 + max(n["round"] for n in row["nodes"]))]
    for n in row["nodes"]:
        if n["feature"] is None:
            trees[n["round"]].leaves[n["node"]] = n["leaf_value"]
        else:
            trees[n["round"]].splits[n["node"]] = (n["feature"], n["threshold"])
    encoder = Encoder({r["column"]: r["levels"] for r in row["levels"]})
    return StoredModel(trees, row["velocity_median"], encoder, row["lowest_risk"], row["highest_risk"])
