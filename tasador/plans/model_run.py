"""The modelling path as a job: features and one seeded split of the clean
table, shared by every model, metric and explanation of a session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import config
from tasador.operators import modeling as M
from tasador.plans.cleaning_run import clean_table
from tasador.plans.memo import folder_state, once
from tasador.session import land, scratch_path

MODEL_NAMES = {
    "median": config.MODEL_MEDIAN,
    "linear": config.MODEL_LINEAR,
    "boosted": config.MODEL_BOOSTED,
    "boosted_city": config.MODEL_BOOSTED_CITY,
}


@dataclass
class ModelRun:
    key: tuple
    features: DataFrame
    train: DataFrame
    test: DataFrame
    rows: int
    train_rows: int
    test_rows: int

    def model(self, name: str) -> M.FittedModel:
        """Fit a model on the training rows once per session and keep it for reuse."""
        return once(self.key + ("model", name), lambda: self._fit(name))

    def _fit(self, name: str) -> M.FittedModel:
        if name == "median":
            return M.fit_median(self.train)
        if name == "median_log":
            return M.fit_median(self.train, log_target=True)
        if name == "linear":
            return M.fit_linear(self.train)
        if name == "boosted":
            return M.fit_boosted(self.train, with_city=False, count=self.train_rows)
        if name == "boosted_city":
            return M.fit_boosted(self.train, with_city=True, count=self.train_rows)
        raise KeyError(name)

    def scored(self, name: str) -> DataFrame:
        """Holdout rows with the label and the model's prediction."""
        return self.model(name).predict(self.test)


def model_run(spark: SparkSession, data_dir: str) -> ModelRun:
    """Features and split of the clean table of ``data_dir``, landed once per session."""
    key = ("models", folder_state(spark, data_dir))
    return once(key, lambda: _build_run(spark, data_dir, key))


def _build_run(spark: SparkSession, data_dir: str, key: tuple) -> ModelRun:
    clean = clean_table(spark, data_dir)
    n = clean.count()
    feats = M.assign_split(M.model_features(clean), count=n)
    feats = land(feats, scratch_path(spark, "model_features"))
    test_rows = M.test_size(n)
    train = feats.where(F.col("split") == "train").drop("split")
    test = feats.where(F.col("split") == "test").drop("split")
    return ModelRun(key, feats, train, test, n, n - test_rows, test_rows)
