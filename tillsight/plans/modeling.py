"""Shared helpers for modeling jobs: writing train/test splits, and fitting and saving models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from tillsight.ml.base import Features, Learner, Model, TaskSpec
from tillsight.operators import preprocessing, statistics
from tillsight.operators.orders import feature_medians, impute_missing
from tillsight.plans.stages import Run
from tillsight.session import run_concurrently
from tillsight.sources import files
from tillsight.sources.scratch import materialize

MODEL_FOLDER = "models"


class TrainTestSplit(NamedTuple):
    """The stored training and test sets of an order dataset, with its feature specification."""

    train: DataFrame
    test: DataFrame
    features: Features

    @property
    def core(self) -> DataFrame:
        """The earlier training orders, used to fit candidate models."""
        return self.train.filter(col("stage") == "core")

    @property
    def validation(self) -> DataFrame:
        """The latest training orders, used to compare candidate models."""
        return self.train.filter(col("stage") == "validation")

    def problem(self, label: str) -> TaskSpec:
        """Return the task specification for predicting ``label`` from this split's features."""
        return TaskSpec(self.features, label, ["order_id"])


def impute_and_store_medians(
    run: Run,
    name: str,
    orders: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Impute missing values in materialized orders and save the medians with the models for reuse at inference."""
    medians = feature_medians(orders, numeric_columns)
    files.write_text(
        run.spark, run.path(MODEL_FOLDER, f"{name}_medians.json"), json.dumps(medians)
    )
    return impute_missing(orders, medians, categorical_columns)


def read_medians(run: Run, name: str) -> dict[str, float | None]:
    """Read the medians saved by ``impute_and_store_medians``."""
    return json.loads(
        files.read_text(run.spark, run.path(MODEL_FOLDER, f"{name}_medians.json"))
    )


def write_split(
    run: Run,
    name: str,
    dataset: DataFrame,
    categorical_columns: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Write a dataset as ``<name>_train`` and ``<name>_test``, and return each order's split assignment.

    Also writes a summary per split and class counts for the last label, which must be categorical.
    """
    split_df = preprocessing.split_and_encode(dataset, categorical_columns)
    encoded_columns = [
        column + preprocessing.ONE_HOT_SUFFIX for column in categorical_columns
    ]
    label_means = (avg(label).alias(f"mean_{label}") for label in labels)
    tables = {
        f"{name}_train": split_df.filter(col("split") == "train"),
        f"{name}_test": split_df.filter(col("split") == "test"),
        f"{name}_split_summary": statistics.dataset_summary(
            split_df.drop(*encoded_columns), *label_means, by=["split"]
        ),
        f"{name}_split_labels": preprocessing.label_summary(split_df, labels[-1]),
        f"{name}_train_test": split_df.select(
            "order_id",
            "purchase_timestamp",
            "split",
            "stage",
            *encoded_columns,
            *labels,
        ),
    }
    return run.write_all(tables)[f"{name}_train_test"]


def read_split(run: Run, name: str, numeric_columns: Sequence[str]) -> TrainTestSplit:
    """Read the train/test split written by ``write_split``."""
    train = run.read(f"{name}_train")
    return TrainTestSplit(
        train,
        run.read(f"{name}_test"),
        Features(numeric_columns, preprocessing.get_one_hot_levels(train)),
    )


def split_labels(orders: DataFrame, *labels: str) -> TrainTestSplit:
    """Split like ``write_split`` with labels only. Baselines need no features, so Spark can prune those columns."""
    split_df = preprocessing.split_by_time(
        materialize(orders.select("order_id", "purchase_timestamp", *labels))
    )
    return TrainTestSplit(
        split_df.filter(col("split") == "train"),
        split_df.filter(col("split") == "test"),
        Features([]),
    )


def fit_and_store(
    run: Run, name: str, learner: Learner, train: DataFrame, task: TaskSpec
) -> Model:
    """Fit a model, save it under ``name`` and write its feature importances to ``<name>_importance``."""
    model = learner.fit(train, task)
    run_concurrently(
        run.spark,
        lambda: model.save(run.spark, run.path(MODEL_FOLDER, name)),
        lambda: run.write(f"{name}_importance", model.importances(run.spark)),
    )
    return model
