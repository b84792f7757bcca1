"""Boosted trees with MLlib's ``GBTClassifier``, scored into a plain scored table.

MLlib's defaults differ from common practice (20 trees of depth 5,
32 bins), so trees, depth, rate and bins are always set. MLlib also starts
from the first tree at weight one and uses mean-gradient leaves; see
``kiln.operators.newton`` for the exact TreeBoost algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import saved_models
from kiln.operators.features import check_features_numeric
from kiln.session import checkpoint_root


def fit_gbt(train: DataFrame, features: list[str], label: str, n_estimators: int = 100,
            learning_rate: float = 0.1, max_depth: int = 3, max_bins: int = 256, seed: int = 42) -> GbtModel:
    """Assemble the features (nulls fail) and fit ``GBTClassifier``; binary labels only."""
    check_features_numeric(train, features)
    if not 0 < learning_rate <= 1:
        raise ValueError("MLlib accepts learning rates in (0, 1] only")
    classes = [r[0] for r in train.select(label).distinct().limit(3).collect()]
    if len(classes) != 2:
        raise ValueError(f"the training label must have exactly two classes, found {sorted(classes)}")
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=n_estimators, stepSize=learning_rate,
                        maxDepth=max_depth, maxBins=max_bins, seed=seed, predictionCol="_mllib_prediction")
    gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    checkpoint_root(train.sparkSession)
    # evenly filled partitions: every tree level runs one task for each
    prepared = train.select(*features, F.col(label).cast("double").alias("_label")).hint("rebalance").checkpoint()
    return GbtModel(list(features), Pipeline(stages=[assembler, gbt]).fit(prepared))


@dataclass(frozen=True)
class GbtModel:
    """A fitted pipeline and the names of its features."""

    features: list[str]
    pipeline: PipelineModel

    def predict(self, df: DataFrame, keep: list) -> DataFrame:
        """``keep`` columns plus probability of class 1 and prediction (probability > 0.5).

        Features are matched by name; a missing one fails now, a null at run time.
        """
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise ValueError(f"features used by the model are missing: {missing}")
        p = vector_to_array(F.col("_probability"))[1]
        return self.pipeline.transform(df).select(*keep, p.alias("probability")).withColumn(
            "prediction", F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        saved_models.begin_save(spark, path, overwrite)
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        saved_models.finish_save(spark, path, {"kind": "mllib", "features": self.features})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GbtModel:
        meta = saved_models.read_meta(spark, path)
        return cls(meta["features"], PipelineModel.load(f"{path}/pipeline"))
