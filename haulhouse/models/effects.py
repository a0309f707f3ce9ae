"""Linear regression with a learned offset for each route, driver or vehicle.

Driver ids have too high a cardinality to each get a coefficient in a model that fits on one machine. The regression
therefore uses only a few global features, and its residuals are averaged per id into tables joined at scoring time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup
from haulhouse.sources.filesystem import FileSystem
from haulhouse.sources.scratch import checkpoint_df, scratch_space

_NUM_HASHED_FEATURES = 512


@dataclass(frozen=True, eq=False)
class EffectsModel:
    """A model specification and the ``folder`` that ``train`` saves to and ``score`` loads from.

    String ``features`` are categorical, and null values are ignored. Offsets are fitted for each column in ``ids``,
    in order, and shrunk toward zero as if every id had ``prior_rows`` additional rows with zero residual.
    """

    folder: str
    target: Column
    features: Mapping[str, Column]
    ids: Sequence[str]
    prior_rows: int

    def train(self, df: DataFrame) -> bool:
        """Fit and save the model. Return whether there were any training rows."""
        spark = df.sparkSession
        labeled = df.withColumns({"label": self.target, **self.features}).select(
            "label", *self.features, *self.ids
        )
        with scratch_space(spark) as scratch:
            examples, metrics = scratch.write(labeled, examples=F.count("*"))
            if not metrics["examples"]:
                FileSystem(spark, self.folder).make_folder(f"{self.folder}/untrained")
                return False
            regression = self._fit_regression(examples)
            regression.save(f"{self.folder}/regression")

            fitted = regression.transform(self._hashed(examples))
            offset = F.sum(F.col("label") - F.col("estimate")) / (
                F.count("*") + self.prior_rows
            )
            for key in self.ids:
                fitted.groupBy(key).agg(offset.alias("offset")).write.parquet(
                    f"{self.folder}/{key}_offsets"
                )
                fitted = self._with_offset(fitted, key)
        return True

    def score(self, df: DataFrame) -> DataFrame:
        """Add the saved model's ``estimate``. Unseen ids get no offset, and a model trained on no rows predicts 0."""
        if FileSystem(df.sparkSession, self.folder).exists(f"{self.folder}/untrained"):
            return df.withColumn("estimate", F.lit(0.0))
        regression = LinearRegressionModel.load(f"{self.folder}/regression")
        scored = regression.transform(self._hashed(df.withColumns(dict(self.features))))
        scored = scored.select(*df.columns, "estimate")
        for key in self.ids:
            scored = self._with_offset(scored, key)
        return scored

    def _fit_regression(self, examples: DataFrame) -> LinearRegressionModel:
        """Fit on count-weighted label means per feature combination: the same least-squares fit on far fewer rows."""
        group_means = examples.groupBy(*self.features).agg(
            F.avg("label").alias("label"), F.count("*").alias("rows")
        )
        estimator = LinearRegression(
            solver="normal", regParam=1e-4, weightCol="rows", predictionCol="estimate"
        )
        return estimator.fit(self._hashed(checkpoint_df(group_means)))

    def _hashed(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        return hasher.transform(df)

    def _with_offset(self, df: DataFrame, key: str) -> DataFrame:
        reader = df.sparkSession.read.schema(f"{key} bigint, offset double")
        return (
            lookup(df, reader.parquet(f"{self.folder}/{key}_offsets"), key, "left")
            .withColumn("estimate", F.col("estimate") + F.zeroifnull("offset"))
            .drop("offset")
        )
