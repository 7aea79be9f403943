"""Robust Mahalanobis distances from minimum covariance determinant (MCD) estimates, in pure Spark SQL.

A stratum's estimate is the mean and covariance of the ``support`` fraction of its vectors whose
covariance has the smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen,
1999): compute all distances under the current estimate, keep the nearest vectors, and re-estimate.

Each step is a single aggregation over all strata. Vectors are aggregated into narrow distance bins and
the nearest bins are kept, so no stratum is ever sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    posexplode,
    row_number,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from tillsight.llm.frames import broadcast_if_small, stored

BINS_PER_LOG_DISTANCE = 64
MAX_STEPS = 30
# Stop iterating when the log determinant, averaged over all vectors, decreases by less than this.
TOLERANCE = 0.005
# The first step ranks vectors by the classical covariance or by Euclidean distance. The better final estimate is used.
INITIAL_ESTIMATORS = ("classical", "spherical")
MAX_BROADCAST_ESTIMATES = 100_000


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def with_robust_distance(
    df: DataFrame,
    noise_std: Mapping[str, float],
    group_cols: Sequence[str],
    support: float = 0.75,
    min_rows: int = 100,
) -> DataFrame:
    """Add each row's robust Mahalanobis distance within its stratum (``distance``) and globally (``overall_distance``).

    ``noise_std`` maps each feature column to a standard deviation whose square is added to its estimated variance.
    This keeps the covariance invertible when there are few rows or a feature is nearly constant.

    Strata are defined by ``group_cols``, with null treated as a regular value. Vectors are deduplicated so that
    duplicates cannot dominate the estimate. A group with fewer than ``min_rows`` vectors falls back to the
    stratum without the last grouping column, and so on up to the whole dataset.
    """
    features = list(noise_std)
    df = df.withColumn("_group", _stratum_key(group_cols))
    vectors = stored(df.select("_group", *group_cols, *features).distinct())
    strata = stored(_assign_strata(vectors, group_cols, min_rows))
    members = vectors.join(broadcast_if_small(strata), "_group").select(
        "_stratum", *features
    )
    estimates = stored(
        strata.join(_run_concentration_steps(members, noise_std, support), "_stratum")
    )
    for output_col, condition in (
        ("distance", "_judges"),
        ("overall_distance", "_level = 0"),
    ):
        with_estimates = df.join(
            broadcast_if_small(estimates.filter(condition), MAX_BROADCAST_ESTIMATES),
            "_group",
        )
        df = with_estimates.select(
            *df.columns, sqrt(_squared_mahalanobis(features)).alias(output_col)
        )
    return df.drop("_group")


def _stratum_key(columns: Sequence[str]) -> Column:
    return xxhash64(to_json(struct(lit(len(columns)).alias("_level"), *columns)))


def _assign_strata(
    vectors: DataFrame, group_cols: Sequence[str], min_rows: int
) -> DataFrame:
    """Map each group to the in-use strata that contain it. ``_judges`` flags the finest one that is large enough."""
    levels = array(
        *(_stratum_key(group_cols[:level]) for level in range(len(group_cols) + 1))
    )
    groups = vectors.groupBy("_group", *group_cols).count()
    exploded = stored(
        groups.select("_group", "count", posexplode(levels).alias("_level", "_stratum"))
    )
    with_sizes = exploded.join(
        exploded.groupBy("_stratum").agg(F.sum("count").alias("size")), "_stratum"
    )
    is_finest = col("_level") == F.max("_level").over(Window.partitionBy("_group"))
    eligible = with_sizes.filter(f"size >= {min_rows} OR _level = 0").withColumn(
        "_judges", is_finest
    )
    used_strata = eligible.filter("_judges OR _level = 0").select("_stratum").distinct()
    return eligible.join(used_strata, "_stratum").select(
        "_group", "_stratum", "_level", "_judges"
    )


def _run_concentration_steps(
    members: DataFrame, noise_std: Mapping[str, float], support: float
) -> DataFrame:
    """Run concentration steps and return the estimate with the smallest determinant for each stratum."""
    features = list(noise_std)
    # Corrects for the trimmed tails, assuming the inliers are normally distributed.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, len(features)), len(features) + 2
    )
    totals = members.groupBy("_stratum").agg(*_moments(features))
    initial_moments = totals.withColumn(
        "_start", explode(lit(list(INITIAL_ESTIMATORS)))
    )
    estimates = stored(
        _estimate_from_moments(
            initial_moments, noise_std, (col("_start") == "classical").cast("double")
        )
    )
    log_det = math.inf
    for _ in range(MAX_STEPS):
        with_estimates = members.join(
            broadcast_if_small(estimates, MAX_BROADCAST_ESTIMATES), "_stratum"
        )
        estimates = stored(
            _estimate_from_moments(
                _nearest_moments(with_estimates, features, support),
                noise_std,
                lit(consistency_factor),
            )
        )
        prev_log_det = log_det
        log_det = estimates.agg(
            F.sum(col("_log_det") * col("_n")) / F.sum("_n")
        ).first()[0]
        if log_det is None or prev_log_det - log_det < TOLERANCE:
            break
    rank = row_number().over(
        Window.partitionBy("_stratum").orderBy("_log_det", "_start")
    )
    return estimates.withColumn("_rank", rank).filter(col("_rank") == 1)


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _moments(features: Sequence[str]) -> list[Column]:
    """Return the count, sum and sum-of-products aggregates needed to compute a mean and covariance."""
    x = [col(name) for name in features]
    sums = [F.sum(value).alias(f"_sum{i}") for i, value in enumerate(x)]
    products = [
        F.sum(x[i] * x[j]).alias(f"_sum{i}_{j}") for i, j in _lower_triangle(len(x))
    ]
    return [count("*").alias("_n"), *sums, *products]


def _nearest_moments(
    with_estimates: DataFrame, features: Sequence[str], support: float
) -> DataFrame:
    """Compute the moments of the nearest ``support`` fraction of vectors. The boundary bin gets a fractional weight."""
    keys = ["_stratum", "_start"]
    distance_bin = floor(
        log1p(_squared_mahalanobis(features)) * BINS_PER_LOG_DISTANCE
    ).alias("_bin")
    bins = (
        with_estimates.select(*keys, distance_bin, *features)
        .groupBy(*keys, "_bin")
        .agg(*_moments(features))
    )
    window = Window.partitionBy(*keys)
    n_remaining = (
        support * F.sum("_n").over(window)
        - F.sum("_n").over(window.orderBy("_bin"))
        + col("_n")
    )
    weighted = bins.withColumn(
        "_weight", least(n_remaining / col("_n"), lit(1.0))
    ).filter(col("_weight") > 0)
    moment_cols = bins.drop(*keys, "_bin").columns
    return weighted.groupBy(*keys).agg(
        *(F.sum(col(name) * col("_weight")).alias(name) for name in moment_cols)
    )


def _estimate_from_moments(
    moments: DataFrame, noise_std: Mapping[str, float], cov_scale: Column
) -> DataFrame:
    """Compute means, inverse covariances and log determinants. The sweep operator leaves the inverses negated."""
    n_features = len(noise_std)
    stds = list(noise_std.values())
    passthrough_cols = ["_stratum", "_start", "_n"]
    means = [f"_sum{i} / _n AS _mean{i}" for i in range(n_features)]
    covariances = [
        f"_widening * (_sum{i}_{j} - _sum{i} * _sum{j} / _n) / _n + {stds[i] ** 2 * (i == j)}D AS {_cell_name(i, j)}"
        for i, j in _lower_triangle(n_features)
    ]
    matrix = moments.withColumn("_widening", cov_scale).selectExpr(
        *passthrough_cols, *means, *covariances, "0D AS _log_det"
    )
    passthrough_cols += [f"_mean{i}" for i in range(n_features)]
    for pivot in range(n_features):
        cells = [
            f"{_sweep_expr(i, j, pivot)} AS {_cell_name(i, j)}"
            for i, j in _lower_triangle(n_features)
        ]
        matrix = matrix.selectExpr(
            *passthrough_cols,
            *cells,
            f"_log_det + ln({_cell_name(pivot, pivot)}) AS _log_det",
        )
    return matrix


def _cell_name(i: int, j: int) -> str:
    return f"_cell{max(i, j)}_{min(i, j)}"


def _sweep_expr(i: int, j: int, pivot: int) -> str:
    if i == j == pivot:
        return f"-1 / {_cell_name(pivot, pivot)}"
    if pivot in (i, j):
        return f"{_cell_name(i, j)} / {_cell_name(pivot, pivot)}"
    return f"{_cell_name(i, j)} - {_cell_name(i, pivot)} * {_cell_name(j, pivot)} / {_cell_name(pivot, pivot)}"


def _squared_mahalanobis(features: Sequence[str]) -> Column:
    centred = [f"(`{name}` - _mean{i})" for i, name in enumerate(features)]
    terms = [
        f"{1 + (i != j)} * {_cell_name(i, j)} * {centred[i]} * {centred[j]}"
        for i, j in _lower_triangle(len(features))
    ]
    return F.abs(expr(" + ".join(terms)))
