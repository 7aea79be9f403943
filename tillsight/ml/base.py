"""Task specifications, base classes and helpers shared by the supervised learners."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    map_from_arrays,
    pmod,
)

from tillsight.functions.categories import category_index
from tillsight.functions.money import mean_amount
from tillsight.functions.numbers import finite_or_zero
from tillsight.sources import files
from tillsight.sources.literals import small_table

SEED = 42
MANIFEST = "model.json"


@dataclass(frozen=True)
class Features:
    """Numeric columns, and categorical columns with the levels seen in training. Missing numbers count as 0."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The numeric columns, then ``<column>_<level>`` for every level."""
        return [
            *self.numeric,
            *(
                f"{column}_{level}"
                for column, levels in self.levels.items()
                for level in levels
            ),
        ]

    @property
    def level_counts(self) -> list[int]:
        """The number of levels of each categorical column."""
        return [len(levels) for levels in self.levels.values()]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a Spark ML vector with one entry per name. It is sparse if there are many levels."""
        numeric_vector = array_to_vector(array(*map(finite_or_zero, self.numeric)))
        size_metadata = {"ml_attr": {"num_attrs": len(self.numeric)}}
        index_cols = {
            f"_{column}_place": self._place(column)
            for column, levels in self.levels.items()
            if levels
        }
        one_hot_cols = [f"{name}_hot" for name in index_cols]
        encoded = df.select(
            "*",
            numeric_vector.alias("_numbers", metadata=size_metadata),
            *index_cols.values(),
        )
        if index_cols:
            encoded = (
                OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
                .fit(encoded)
                .transform(encoded)
            )
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols], outputCol="features"
        )
        # Drop the categorical metadata, which would stop Spark ML's trees from fitting a single-row dataset.
        features_col = col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": len(self.names)}}
        )
        return assembler.transform(encoded).select(*df.columns, features_col)

    def _place(self, column: str) -> Column:
        """Return the zero-based level index. Unseen values get the last index, which the encoder drops."""
        count = len(self.levels[column]) + 1
        metadata = {"ml_attr": {"type": "nominal", "num_vals": count}}
        return pmod(category_index(column, self.levels[column]) - 1, count).alias(
            f"_{column}_place", metadata=metadata
        )

    def compact(self) -> Column:
        """Return an array with one entry per column, encoding categorical values as their level index."""
        level_indices = (
            category_index(column, levels).cast("double")
            for column, levels in self.levels.items()
        )
        return array(*map(finite_or_zero, self.numeric), *level_indices)


@dataclass(frozen=True)
class TaskSpec:
    """The features and label of a supervised task. ``key`` identifies a row and seeds all per-row randomness."""

    features: Features
    label: str
    key: Sequence[str]


class Model(ABC):
    """A fitted model."""

    features: Features

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``. Classifiers also add ``probability``, a map from each class to its probability."""

    @abstractmethod
    def gains(self) -> Sequence[float]:
        """Return the error reduction achieved by the splits on each feature, in ``features.names`` order."""

    @abstractmethod
    def store_state(self, spark: SparkSession, folder: str) -> dict:
        """Write any large artifacts to the folder and return the remaining state as JSON-serialisable values."""

    @classmethod
    @abstractmethod
    def restore(cls, features: Features, state: dict, folder: str) -> Model:
        """Rebuild a model from what ``store_state`` wrote and returned."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so that ``load_model`` can restore it."""
        state = self.store_state(spark, folder)
        manifest = {
            "kind": type(self).__name__,
            "features": asdict(self.features),
            "state": state,
        }
        files.write_text(spark, files.join(folder, MANIFEST), json.dumps(manifest))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the error reduction. All importances are 0 if the model has no splits."""
        gains = self.gains()
        total_gain = sum(gains) or 1.0
        importances = [
            (name, float(gain / total_gain))
            for name, gain in zip(self.features.names, gains, strict=True)
        ]
        ranked = enumerate(
            sorted(importances, key=lambda row: (-row[1], row[0])), start=1
        )
        schema = "feature string, importance double, importance_rank int"
        return small_table(spark, [(*row, rank) for rank, row in ranked], schema)


@dataclass
class UntrainedModel(Model):
    """A placeholder model for an empty training set. ``predict`` returns an empty DataFrame."""

    features: Features

    def predict(self, df: DataFrame) -> DataFrame:
        columns = {
            "prediction": lit(None).cast("double"),
            "probability": lit(None).cast("map<int,double>"),
        }
        return df.limit(0).withColumns(columns)

    def gains(self) -> Sequence[float]:
        return [0.0] * len(self.features.names)

    def store_state(self, spark: SparkSession, folder: str) -> dict:
        return {}

    @classmethod
    def restore(cls, features: Features, state: dict, folder: str) -> UntrainedModel:
        return cls(features)


class Learner(ABC):
    """Hyperparameters for fitting a model. Training is deterministic and independent of row order."""

    @abstractmethod
    def fit(self, df: DataFrame, task: TaskSpec) -> Model:
        """Fit a model on all rows."""


class LabelStats(NamedTuple):
    """The number of training rows, and the mean, minimum and maximum of their numeric label."""

    rows: int
    mean: float
    lowest: float
    highest: float


def compute_label_stats(df: DataFrame, label: str) -> LabelStats:
    """Summarise a numeric label. The mean comes from an exact sum, so row order does not affect it."""
    return LabelStats(
        *df.agg(F.count("*"), mean_amount(label), F.min(label), F.max(label)).first()
    )


def count_classes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class, sorted by class."""
    return dict(sorted(df.groupBy(label).count().collect()))


def balanced_weights(counts: Mapping[int, int]) -> list[float]:
    """Return per-class sample weights that give every class the same total weight."""
    return [sum(counts.values()) / (len(counts) * count) for count in counts.values()]


def class_targets(label: str, counts: Mapping[int, int]) -> list[Column]:
    """Return columns for a row's class index (``label``) and its balanced class weight (``weight``)."""
    class_idx = array_position(lit(list(counts)), col(label)).cast("int") - 1
    weights = balanced_weights(counts)
    # Spark ML reads the class count from this metadata. It rejects a single class, and its binary forests keep a
    # reference to the session, which tasks cannot always serialise. An empty class does not affect the results.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(counts), 3)}}
    return [
        class_idx.cast("double").alias("label", metadata=metadata),
        lit(weights)[class_idx].alias("weight"),
    ]


def with_class_prediction(
    df: DataFrame, classes: Sequence[int], probabilities: Column
) -> DataFrame:
    """Add ``probability`` and ``prediction`` from an array of class probabilities. Ties go to the smaller class."""
    labels = lit(list(classes))
    probs_col = col("_chances")
    prediction = element_at(
        labels, array_position(probs_col, array_max(probs_col)).cast("int")
    )
    columns = {
        "probability": map_from_arrays(labels, probs_col),
        "prediction": prediction.cast("double"),
    }
    return (
        df.withColumn("_chances", F.slice(probabilities, 1, len(classes)))
        .withColumns(columns)
        .drop("_chances")
    )
