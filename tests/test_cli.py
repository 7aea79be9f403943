"""Tests for the CLI, including SQL file execution."""

from __future__ import annotations

import pytest
from tillsight.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_command_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The ten products with the highest sales." in capsys.readouterr().out


def test_upsert_requires_output_directory(odd, capsys):
    assert main(["run", "upsert_dim_order", odd]) == 1
    assert "output folder" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("text", "status", "message"),
    [
        ("﻿-- é\nSELECT max(seller_key) * 1000 AS most FROM Dim_Seller;\n", 0, "14000"),
        ("CREATE OR REPLACE TEMPORARY VIEW nothing AS SELECT 1", 0, ""),
        (" /* a comment */ ;\n-- and another", 1, "is empty"),
        (None, 1, "not found"),
        ("SELECT no_such_column FROM dim_seller", 1, "no_such_column"),
    ],
)
def test_sql_command_exit_code_and_output(odd, tmp_path, capsys, text, status, message):
    if text is not None:
        (tmp_path / "query.sql").write_text(text, encoding="utf-8")
    assert main(["sql", str(tmp_path / "query.sql"), odd]) == status
    assert message in "".join(capsys.readouterr())
