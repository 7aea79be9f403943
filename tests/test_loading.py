"""Tests for the CSV-to-dashboard load pipeline and for resuming runs."""

from __future__ import annotations

import csv
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.markets import write_exports
from tests.support import column, collect_single_row
from tillsight.errors import MissingInputError
from tillsight.plans import loading
from tillsight.plans.stages import PROGRESS_FOLDER, Run, stage
from tillsight.sources import files, scratch
from tillsight.sources.exports import read_export
from tillsight.sources.store import Store


def modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_ingest_maps_columns_by_header_and_overwrites_previous_output(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    landing.mkdir()
    (landing / "raw_sellers.csv").write_text(
        "Seller Zip Code Prefix,seller_id,seller_state,seller_city\n7,s,A,B\n"
    )
    (landing / "extra.csv").write_text("code\n007\n")
    for _ in range(2):
        report = loading.ingest_raw_files(spark, str(landing), str(output))
        assert sorted(report.collect()) == [("extra", 1, 1), ("raw_sellers", 1, 4)]
    assert (
        collect_single_row(
            read_export(spark, str(output / "processed"), "raw_sellers")
        )["seller_zip_code_prefix"]
        == 7
    )
    assert column(Store(spark, output / "processed").read("extra"), "code") == ["007"]


def test_ingest_rejects_inconsistent_column_order_within_dataset(spark, tmp_path):
    (tmp_path / "raw_sellers").mkdir()
    (tmp_path / "raw_sellers" / "first.csv").write_text(
        "seller_id,seller_city\ns1,Orel\n"
    )
    (tmp_path / "raw_sellers" / "second.csv").write_text(
        "seller_city,seller_id\nOrel,s2\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        loading.ingest_raw_files(spark, str(tmp_path))


def test_only_exports_declared_single_line_are_split_across_tasks(
    spark, tmp_path, configure
):
    (tmp_path / "landing").mkdir()
    for name in ("declared", "other"):
        (tmp_path / "landing" / f"{name}.csv").write_text(
            "code,note\n" + '7,"a, ""b"""\n' * 1_000
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4_000,
            loading.SINGLE_LINE_SETTING: "raw_orders, declared",
        }
    )
    loading.ingest_raw_files(spark, str(tmp_path / "landing"), str(tmp_path))
    single_line_df, multiline_df = map(
        Store(spark, tmp_path / "processed").read, ("declared", "other")
    )
    assert (
        single_line_df.collect() == multiline_df.collect() == [("7", 'a, "b"')] * 1_000
    )
    assert len(single_line_df.inputFiles()) > len(multiline_df.inputFiles()) == 1


def test_star_schema_rebuild_leaves_catalog_tables_unchanged_until_reload(
    spark, tmp_path
):
    first_source, second_source = (
        write_exports(tmp_path / ids, {"raw_orders": list(zip(ids))})
        for ids in ("a", "bc")
    )
    output = str(tmp_path / "output")

    def get_loaded_order_ids():
        return sorted(
            column(spark.table(f"{loading.DEFAULT_NAMESPACE}.dim_order"), "order_id")
        )

    loading.load_warehouse(spark, first_source, output)
    loading.build_star_schema(spark, second_source, output)
    assert get_loaded_order_ids() == ["a"]
    loading.load_warehouse(spark, f"{output}/star", output)
    assert get_loaded_order_ids() == ["b", "c"]


def test_ingest_raises_when_landing_folder_has_no_csv_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing to load")
    with pytest.raises(MissingInputError):
        loading.ingest_raw_files(spark, str(tmp_path))


def test_resume_skips_stage_only_if_completed_on_same_input(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    attempts = []
    source.mkdir()

    @stage
    def numbers(spark, source, run):
        attempts.append(run.attempt)
        result = run.write("numbers", spark.range(3))
        if len(attempts) == 1:
            raise InterruptedError
        return result

    def resume():
        return numbers(
            spark, str(source), Run.resuming(spark, str(output), str(source))
        ).count()

    with pytest.raises(InterruptedError):
        resume()
    assert (resume(), resume(), attempts) == (3, 3, [1, 2])

    (source / "new.csv").write_text("changed input")
    assert (resume(), resume(), len(attempts)) == (3, 3, 3)

    (output / PROGRESS_FOLDER / "numbers").write_text("")
    assert (resume(), len(attempts)) == (3, 4)

    numbers(spark, str(source), str(output))
    assert (resume(), len(attempts)) == (3, 6)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in path


def test_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert sorted(column(scratch.materialize_and_clean_up(spark, build), "id")) == [
        1,
        2,
    ]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
