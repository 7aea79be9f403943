"""Index and one-hot encoding for categorical columns."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    col,
    crc32,
    from_json,
    lit,
    try_element_at,
    zeroifnull,
)


def category_index(column: str, categories: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``categories``, or 0 for null and unknown values.

    Spark map lookups are linear scans, so the categories are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(categories) + 1)]
    for index, category in enumerate(categories, start=1):
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = index
    lookup = from_json(lit(json.dumps(buckets)), "array<map<string,int>>")
    value = col(column)
    return zeroifnull(
        try_element_at(lookup[crc32(value.cast("binary")) % len(buckets)], value)
    )


def one_hot(column: str, categories: Sequence[str]) -> Column:
    """One-hot encode a column as an array with one entry per category. Unknown values encode as all zeros."""
    # Slicing a constant array keeps the generated code short. The JVM does not JIT-compile very large methods.
    template = array_insert(
        array_repeat(lit(0), 2 * len(categories)), len(categories) + 1, lit(1)
    )
    return F.slice(
        template,
        len(categories) + 2 - category_index(column, categories),
        len(categories),
    )
