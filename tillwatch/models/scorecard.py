"""An additive fraud model whose log-odds are an intercept plus one weight per factor value."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.scaling.joins import fits_broadcast, skew_join
from tillwatch.scaling.small import create_local_df

LEVEL_SCHEMA = "factor string, factor_value string, transactions bigint, weight double"
_INTERCEPT = "intercept"


@dataclass(frozen=True, eq=False)
class Scorecard:
    """A fitted model that scores rows with one string column per factor. Unseen values get a weight of 0.

    ``levels`` has one row per factor value, with its count of training ``transactions`` and its ``weight``.
    It is kept as a DataFrame, so model size is not limited by driver memory.
    """

    intercept: float
    training_rows: int
    levels: DataFrame

    def score(self, df: DataFrame, factors: Collection[str]) -> DataFrame:
        """Add a ``<factor>_weight`` column for each factor, and the predicted ``fraud_probability``."""
        weights = self.levels.selectExpr(
            "concat(factor, '=', factor_value) AS _level", "weight AS _weight"
        )
        can_broadcast = fits_broadcast(weights)
        for factor in factors:
            df = df.withColumn("_level", F.concat(F.lit(f"{factor}="), factor))
            if can_broadcast:
                df = df.join(F.broadcast(weights), "_level", "left")
            else:
                df = skew_join(
                    df,
                    weights.filter(F.col("_level").startswith(f"{factor}=")),
                    ["_level"],
                )
            df = df.withColumn(
                f"{factor}_weight", F.coalesce("_weight", F.lit(0.0))
            ).drop("_level", "_weight")
        log_odds = sum(
            (F.col(f"{factor}_weight") for factor in factors), F.lit(self.intercept)
        )
        return df.withColumn("fraud_probability", 1 / (1 + F.exp(-log_odds)))

    def mean_weights(self) -> dict[str, float]:
        """Return each factor's mean weight over the training rows."""
        mean = F.expr("sum(weight * transactions) / sum(transactions)")
        return dict(self.levels.groupBy("factor").agg(mean).collect())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table to ``path``, which must not already exist."""
        intercept_df = create_local_df(
            spark,
            [(_INTERCEPT, None, self.training_rows, self.intercept)],
            LEVEL_SCHEMA,
        )
        intercept_df.unionByName(self.levels).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        model_df = spark.read.schema(LEVEL_SCHEMA).parquet(path)
        (intercept_row,) = model_df.filter("factor_value IS NULL").collect()
        return cls(
            intercept_row.weight,
            intercept_row.transactions,
            model_df.filter("factor_value IS NOT NULL"),
        )
