"""Gradient-boosted trees with isotonic calibration over a column of dense features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import stored


@dataclass
class CalibratedTrees:
    """A fitted scorer; without trees (only one class was seen) every row gets the prior."""

    trees: GBTClassificationModel | None
    steps: IsotonicRegressionModel | None
    prior: float

    def score(self, df: DataFrame, features: str, out: str) -> DataFrame:
        """Add ``out``: the calibrated probability of label 1, from 0 to 1."""
        if self.trees is None:
            return df.withColumn(out, F.lit(self.prior))
        raw = self.trees.transform(df.withColumn("_vector", array_to_vector(F.col(features))))
        raw = raw.withColumn("_raw", vector_to_array("_probability")[1])
        return (
            self.steps.transform(raw)
            .withColumn(out, F.least(F.greatest(F.col("_steps"), F.lit(0.0)), F.lit(1.0)))
            .drop("_vector", "_margin", "_probability", "_class", "_raw", "_steps")
        )


def fit_calibrated(rows: DataFrame, trees: int = 20, depth: int = 4, partitions: int = 4) -> CalibratedTrees:
    """Fit on ``features array<double>, label double, calibrate boolean``.

    Rows with ``calibrate`` don't grow trees; they teach the isotonic steps how often a
    tree score comes true. The caller bounds the number of rows; they are stored first, since
    boosting reads them once per tree level.
    """
    rows = stored(rows.select("features", "label", "calibrate").repartition(partitions), "boosting")
    counts = {(r.calibrate, r.label): r["count"] for r in rows.groupBy("calibrate", "label").count().collect()}
    total = sum(counts.values())
    positive = sum(n for (_, label), n in counts.items() if label == 1)
    if any(not counts.get((c, y)) for c in (False, True) for y in (0.0, 1.0)):
        return CalibratedTrees(None, None, positive / total if total else 0.0)
    vectors = rows.withColumn("_vector", array_to_vector("features")).drop("features")
    learner = GBTClassifier(
        featuresCol="_vector", labelCol="label", predictionCol="_class", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7
    )
    learner = learner.setRawPredictionCol("_margin").setProbabilityCol("_probability")
    model = learner.fit(vectors.filter(~F.col("calibrate")))
    held = model.transform(vectors.filter("calibrate")).select(
        vector_to_array("_probability")[1].alias("_raw"), "label"
    )
    steps = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_steps").fit(held)
    return CalibratedTrees(model, steps, positive / total)
