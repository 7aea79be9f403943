"""Tests that one-hot encoding is correct for any number of levels and its generated code fits the JIT size limit."""

from __future__ import annotations

import re

from tillsight.functions.categories import one_hot

MAX_JIT_METHOD_BYTES = 8_000


def test_many_one_hot_columns_stay_within_jit_method_size_limit(spark, capsys):
    sizes = [0, 1, 2, 3, 4, 5, 30]
    df = spark.range(7).selectExpr(
        *(f"nullif(string(id), '{size + 6}') AS c{size}" for size in sizes)
    )
    encoded_df = df.select(
        *(one_hot(f"c{size}", list(map(str, range(size)))) for size in sizes)
    )
    encoded_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
    expected = [
        [[int(index == value) for index in range(size)] for size in sizes]
        for value in range(7)
    ]
    assert list(map(list, encoded_df.collect())) == expected
