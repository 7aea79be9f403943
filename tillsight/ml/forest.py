"""Random forests stored as subforests. Each subforest trains on all rows, and the forest predicts their weighted mean.

Shallow trees use Spark ML, which sends all trees being trained to every task and shuffles per-task statistics
for every node. For deep trees that overhead far exceeds the cost of splitting, so they are trained in ``deep_trees``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, rint

from tillsight.functions.numbers import clamp
from tillsight.ml.arrays import to_lists, to_matrix
from tillsight.ml.base import (
    SEED,
    Features,
    Learner,
    Model,
    TaskSpec,
    UntrainedModel,
    balanced_weights,
    class_targets,
    count_classes,
    compute_label_stats,
    with_class_prediction,
)
from tillsight.ml.binning import build_binned_blocks, compute_quantile_bins
from tillsight.ml.deep_trees import grow_subtrees, grow_top_trees
from tillsight.ml.layout import (
    max_concurrent_fits,
    checkpoint_deterministic_layout,
    row_hash,
    repartition_by_key,
    compute_task_count,
)
from tillsight.ml.saved_trees import (
    Nodes,
    copy_trees,
    summarize_deep_trees,
    read_deep_nodes,
    read_nodes,
    write_deep_trees,
)
from tillsight.ml.splitting import Splitter
from tillsight.session import map_concurrently
from tillsight.sources import files
from tillsight.sources.scratch import materialize, make_unique_path

MAX_SHALLOW_DEPTH = 6
# Maximum number of bins for discretizing a numeric feature, as in Spark ML.
MAX_BINS = 32
# Target node count per subforest, subject to a minimum number of trees.
NODES_PER_SUBFOREST = 25_000
MIN_SUBFOREST_TREES = 25
# Each task shuffles statistics for every node regardless of its row count, so add tasks only once these are full.
TASKS_PER_SUBFOREST = 2
# A fully grown forest is too large to serialize with one task. Above this node count, scoring uses multiple passes.
MAX_TASK_NODES = 2_000_000
# Driver memory limits: total nodes across subforests in training, and nodes per cached fitted subforest.
MAX_TRAINING_NODES = 10_000_000
MAX_IN_MEMORY_SUBFOREST_NODES = 400_000
# Spark ML adds the partition index to the seed, so subforest seeds are spaced far apart.
SEED_STRIDE = 10_000_000

SparkForestModel = RandomForestRegressionModel | RandomForestClassificationModel


class Subforest(NamedTuple):
    """A subset of a forest's trees, saved in the ``source`` folder."""

    source: str
    trees: int
    nodes: int
    importances: Sequence[float]
    is_deep: bool = False

    @classmethod
    def of(cls, spark: SparkSession, model: SparkForestModel) -> Subforest:
        """Save a fitted Spark ML forest to shared storage so that its memory can be released."""
        files.make_temporary_folder(spark, folder := make_unique_path(spark, "grove"))
        model.save(model_path := files.join(folder, "trees"))
        return cls(
            model_path,
            model.getNumTrees,
            model.totalNumNodes,
            model.featureImportances.toArray().tolist(),
        )


def _batch_subforests(
    num_subforests: int, nodes_per_subforest: float, max_nodes: int
) -> list[range]:
    """Split subforest indices into consecutive batches that fit in memory."""
    batch_size = max(1, int(max_nodes // nodes_per_subforest))
    return [
        range(num_subforests)[start : start + batch_size]
        for start in range(0, num_subforests, batch_size)
    ]


@dataclass
class ForestModel(Model):
    """A fitted forest that predicts its mean vote plus ``offset``. ``classes`` is empty for regression.

    Predictions are clamped to ``limits``, the training label range, to guard against rounding error.
    """

    features: Features
    groves: Sequence[Subforest]
    classes: Sequence[int] = ()
    offset: float = 0.0
    limits: Sequence[float] = (0.0, 1.0)
    _held: dict[int, Nodes] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _shares(self) -> list[float]:
        return [
            subforest.trees / sum(other.trees for other in self.groves)
            for subforest in self.groves
        ]

    def _nodes(self, spark: SparkSession, index: int) -> Nodes:
        subforest = self.groves[index]
        reader = read_deep_nodes if subforest.is_deep else read_nodes
        nodes = self._held.get(index) or reader(
            spark, subforest.source, self.features, len(self.classes)
        )
        if subforest.nodes <= MAX_IN_MEMORY_SUBFOREST_NODES:
            self._held[index] = nodes
        return nodes

    def _add_votes(self, df: DataFrame, batch: range) -> DataFrame:
        """Add the weighted votes of a batch of subforests to ``_votes``."""
        subforest_nodes = map_concurrently(
            df.sparkSession, partial(self._nodes, df.sparkSession), batch
        )
        weights = self._shares()[batch.start : batch.stop]
        num_outputs = len(self.classes) or 1
        num_columns = len(self.features.numeric) + len(self.features.levels)

        @arrow_udf("array<double>")
        def accumulate_votes(values: pa.Array, votes: pa.Array) -> pa.Array:
            feature_matrix = to_matrix(values, num_columns)
            total = to_matrix(votes, num_outputs)
            for nodes, weight in zip(subforest_nodes, weights):
                total = total + nodes.vote(feature_matrix) * weight
            return to_lists(total)

        return df.withColumn(
            "_votes", accumulate_votes(self.features.compact(), "_votes")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn("_votes", lit([0.0] * (len(self.classes) or 1)))
        for batch in _batch_subforests(
            len(self.groves),
            max(subforest.nodes for subforest in self.groves),
            MAX_TASK_NODES,
        ):
            scored_df = self._add_votes(
                materialize(scored_df) if batch.start else scored_df, batch
            )

        def clamp_vote(output: int) -> Column:
            return clamp(col("_votes")[output] + self.offset, *self.limits)

        if self.classes:
            scored_df = with_class_prediction(
                scored_df,
                self.classes,
                array(*map(clamp_vote, range(len(self.classes)))),
            )
        else:
            scored_df = scored_df.withColumn("prediction", clamp_vote(0))
        return scored_df.drop("_votes")

    def gains(self) -> Sequence[float]:
        return np.dot(
            self._shares(), [subforest.importances for subforest in self.groves]
        )

    def store_state(self, spark: SparkSession, folder: str) -> dict:
        def save_subforest(index: int) -> Subforest:
            subforest = self.groves[index]
            copy_trees(
                spark,
                subforest.source,
                files.join(folder, f"grove-{index}"),
                subforest.is_deep,
            )
            return subforest._replace(source=f"grove-{index}")

        subforests = map_concurrently(spark, save_subforest, range(len(self.groves)))
        return {
            "groves": subforests,
            "classes": self.classes,
            "offset": self.offset,
            "limits": self.limits,
        }

    @classmethod
    def restore(cls, features: Features, state: dict, folder: str) -> ForestModel:
        subforests = [
            Subforest(files.join(folder, name), *metadata)
            for name, *metadata in state["groves"]
        ]
        return cls(features, **state | {"groves": subforests})


@dataclass(frozen=True)
class _BaseForest(Learner):
    """Base forest learner. By default, a split considers n/3 of n features for regression and sqrt(n) for classification."""

    trees: int
    max_depth: int
    min_leaf_rows: int
    features_per_split: str = "auto"
    seed: int = SEED

    def _grove_counts(self, row_count: int) -> tuple[int, int]:
        """Return the number of subforests and how many fit in memory at once."""
        full_depth_nodes = self.trees * 2 ** (self.max_depth + 1)
        num_subforests = max(
            1,
            min(
                self.trees // MIN_SUBFOREST_TREES,
                math.ceil(full_depth_nodes / NODES_PER_SUBFOREST),
            ),
        )
        max_nodes = min(
            full_depth_nodes, self.trees * 2 * row_count / self.min_leaf_rows
        )
        return num_subforests, max(
            1, int(MAX_TRAINING_NODES * num_subforests // max_nodes)
        )

    def _tried_features(self, num_features: int, default_strategy: str) -> int:
        """Return the feature subset size, interpreting ``features_per_split`` like Spark ML's ``featureSubsetStrategy``."""
        subset_sizes = {
            "all": num_features,
            "onethird": num_features / 3,
            "sqrt": math.sqrt(num_features),
            "log2": max(1, math.log2(num_features)),
        }
        subset_sizes["auto"], strategy = (
            subset_sizes[default_strategy if self.trees > 1 else "all"],
            self.features_per_split.lower(),
        )
        if strategy.isdigit():
            return min(int(strategy), num_features)
        return math.ceil(subset_sizes.get(strategy) or float(strategy) * num_features)

    def _fit_deep_groves(
        self,
        df: DataFrame,
        spec: TaskSpec,
        row_count: int,
        label: Column,
        class_weights: Sequence[float] = (),
    ) -> list[Subforest]:
        spark, features = df.sparkSession, spec.features
        bins = compute_quantile_bins(df, features, row_count, MAX_BINS, keep_rare=True)
        subset_size = self._tried_features(
            len(features.names), "sqrt" if class_weights else "onethird"
        )
        splitter = Splitter(
            bins,
            class_weights,
            self.max_depth,
            self.min_leaf_rows,
            subset_size,
            self.seed,
        )
        train_df = repartition_by_key(
            df, spec.key, row_count, spark.sparkContext.defaultParallelism
        ).select(
            features.compact().alias("values"),
            label.alias("label"),
            row_hash(spec.key, self.seed).alias("hash"),
        )
        num_subforests, max_in_memory = self._grove_counts(row_count)

        def fit_subforest(index: int) -> Subforest:
            top_trees, top_nodes = zip(*top_tree_results[index::num_subforests])
            subtree_rdd = grow_subtrees(blocks, splitter, top_trees)
            top_rdd = spark.sparkContext.parallelize(
                [tuple(fitted) for nodes in top_nodes for fitted in nodes], 1
            )
            files.make_temporary_folder(
                spark, folder := make_unique_path(spark, "grove")
            )
            write_deep_trees(
                spark,
                subtree_rdd.map(tuple).union(top_rdd),
                splitter,
                model_path := files.join(folder, "trees"),
            )
            subtree_rdd.cleanShuffleDependencies()
            return Subforest(
                model_path,
                *summarize_deep_trees(spark, model_path, features),
                is_deep=True,
            )

        blocks = build_binned_blocks(train_df, bins).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            num_tasks = compute_task_count(row_count, TASKS_PER_SUBFOREST)
            top_tree_results = grow_top_trees(
                blocks,
                splitter,
                self.trees,
                row_count / min(num_tasks, TASKS_PER_SUBFOREST),
            )
            return map_concurrently(
                spark,
                fit_subforest,
                range(num_subforests),
                min(max_in_memory, max_concurrent_fits(spark, num_tasks) + 1),
            )
        finally:
            blocks.unpersist()

    def _fit_groves(
        self,
        estimator_factory: Callable[
            ..., RandomForestRegressor | RandomForestClassifier
        ],
        df: DataFrame,
        spec: TaskSpec,
        row_count: int,
        targets: Sequence[Column],
    ) -> list[Subforest]:
        num_subforests, max_in_memory = self._grove_counts(row_count)
        train_df = spec.features.with_vector(df).select(*spec.key, "features", *targets)
        train_df = checkpoint_deterministic_layout(
            train_df, spec.key, row_count, TASKS_PER_SUBFOREST
        )

        def fit_subforest(index: int) -> Subforest:
            estimator = estimator_factory(
                numTrees=len(range(index, self.trees, num_subforests)),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                featureSubsetStrategy=self.features_per_split,
                seed=self.seed + index * SEED_STRIDE,
            )
            return Subforest.of(df.sparkSession, estimator.fit(train_df))

        parallelism = min(
            max_in_memory,
            max_concurrent_fits(
                df.sparkSession, compute_task_count(row_count, TASKS_PER_SUBFOREST)
            ),
        )
        return map_concurrently(
            df.sparkSession, fit_subforest, range(num_subforests), parallelism
        )


class ForestRegressor(_BaseForest):
    """A random forest regressor."""

    def fit(self, df: DataFrame, spec: TaskSpec) -> Model:
        label_stats = compute_label_stats(df, spec.label)
        if not label_stats.rows:
            return UntrainedModel(spec.features)
        # On tiny datasets a bootstrap sample can be empty, so its tree predicts 0. Centring makes that the label mean.
        centred_label = col(spec.label) - label_stats.mean
        if self.max_depth > MAX_SHALLOW_DEPTH:
            # Quantize labels to multiples of this step so that sums over sampled rows are exact in any order.
            step = 2.0 ** (
                math.frexp(label_stats.highest - label_stats.lowest)[1]
                + label_stats.rows.bit_length()
                - 49
            )
            subforests = self._fit_deep_groves(
                df, spec, label_stats.rows, rint(centred_label / step) * step
            )
        else:
            subforests = self._fit_groves(
                RandomForestRegressor,
                df,
                spec,
                label_stats.rows,
                [centred_label.alias("label")],
            )
        return ForestModel(
            spec.features,
            subforests,
            offset=label_stats.mean,
            limits=(label_stats.lowest, label_stats.highest),
        )


class ForestClassifier(_BaseForest):
    """A random forest classifier with balanced class weights."""

    def fit(self, df: DataFrame, spec: TaskSpec) -> Model:
        class_counts = count_classes(df, spec.label)
        if not class_counts:
            return UntrainedModel(spec.features)
        row_count = sum(class_counts.values())
        targets = class_targets(spec.label, class_counts)
        if self.max_depth > MAX_SHALLOW_DEPTH:
            class_index = targets[0].cast(
                "tinyint" if len(class_counts) <= 128 else "int"
            )
            subforests = self._fit_deep_groves(
                df, spec, row_count, class_index, balanced_weights(class_counts)
            )
        else:
            estimator_factory = partial(
                RandomForestClassifier, weightCol="weight", rawPredictionCol=""
            )
            subforests = self._fit_groves(
                estimator_factory, df, spec, row_count, targets
            )
        return ForestModel(spec.features, subforests, list(class_counts))
