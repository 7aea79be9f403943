"""Tests for star schema tables, data quality checks and order dimension upserts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, least, lit

from tests.markets import build_export_table, generate_edge_case_exports, write_exports
from tests.support import (
    assert_same_rows,
    column,
    run_reference_query,
    collect_by_key,
    collect_rows,
    run_concurrently,
)
from tillsight.errors import DataQualityError, MissingInputError
from tillsight.operators.reports import approximate_monthly_kpis
from tillsight.operators.star import (
    LINE_IDS,
    PRIMARY_KEYS,
    REVIEW_COLUMNS,
    SALES_DIMENSIONS,
)
from tillsight.plans import loading, reports, tables
from tillsight.sources.store import Store, table_path
from tillsight.sources.versions import VersionedTable

REFERENCE_QUERY_BY_TABLE = {
    "dim_customer": "clean_customers",
    "dim_product": "translated_products",
    "dim_seller": "clean_sellers",
    "dim_order": "clean_orders",
    "fact_sales": "sales_lines",
    "fact_payments": "clean_payments",
}


@pytest.fixture(scope="module")
def star_rows(spark, odd):
    futures = run_concurrently(
        lambda name: collect_rows(getattr(tables, name)(spark, odd)), PRIMARY_KEYS
    )
    return {name: future.result() for name, future in futures.items()}


@pytest.fixture(scope="module")
def star_zone(spark, odd, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warehouse")
    loading.build_star_schema(spark, odd, str(output_dir))
    return Store(spark, output_dir / loading.STAR_ZONE)


def drop_primary_keys(rows):
    return [
        {
            name: value
            for name, value in row.items()
            if name not in PRIMARY_KEYS.values()
        }
        for row in rows
    ]


@pytest.mark.parametrize("name", REFERENCE_QUERY_BY_TABLE)
def test_star_table_matches_reference_query(star_rows, odd, name):
    actual = drop_primary_keys(star_rows[name])
    expected = run_reference_query(odd, REFERENCE_QUERY_BY_TABLE[name])
    assert_same_rows(
        actual, [{field: row[field] for field in actual[0]} for row in expected]
    )


def test_fact_reviews_preserves_duplicates(star_rows, odd):
    raw_reviews = pq.read_table(table_path(odd, "raw_reviews"), columns=REVIEW_COLUMNS)
    assert_same_rows(
        drop_primary_keys(star_rows["fact_reviews"]), raw_reviews.to_pylist()
    )


@pytest.mark.parametrize("name", [*REFERENCE_QUERY_BY_TABLE, "fact_reviews"])
def test_surrogate_keys_are_consecutive_from_one(star_rows, name):
    assert sorted(row[PRIMARY_KEYS[name]] for row in star_rows[name]) == list(
        range(1, len(star_rows[name]) + 1)
    )


@pytest.mark.parametrize("dimension", SALES_DIMENSIONS)
def test_fact_sales_foreign_keys_match_dimensions(star_rows, dimension):
    surrogate_key = PRIMARY_KEYS[dimension]
    natural_key = surrogate_key.replace("_key", "_id")
    key_by_id = {None: None} | {
        row[natural_key]: row[surrogate_key] for row in star_rows[dimension]
    }
    assert all(
        line[surrogate_key] == key_by_id[line[natural_key]]
        for line in star_rows["fact_sales"]
    )


@pytest.mark.parametrize("name", PRIMARY_KEYS)
def test_written_table_matches_on_demand_result(star_rows, star_zone, name):
    assert_same_rows(star_zone.read(name), star_rows[name])


def test_all_checks_run_on_invalid_star_schema(spark, star_zone, tmp_path):
    invalid_tables = {name: star_zone.read(name) for name in loading.CHECKED_TABLES}
    invalid_tables["dim_product"] = invalid_tables["dim_product"].withColumn(
        "product_key", least("product_key", lit(5))
    )
    Store(spark, tmp_path / "star").write_all(invalid_tables)

    checks = collect_rows(
        loading.validate_warehouse(spark, str(tmp_path / "star"), str(tmp_path))
    )
    failed = {
        (check["table_name"], check["column_name"])
        for check in checks
        if check["status"] == "FAILED"
    }
    assert len(checks) == 11
    assert failed == {("dim_product", "product_key"), ("fact_sales", "product_key")}
    foreign_key_report = collect_by_key(
        Store(spark, tmp_path).read("warehouse_foreign_keys"), "column_name"
    )
    assert len(foreign_key_report["product_key"]["sample_bad_keys"]) == 10
    with pytest.raises(MissingInputError, match="dim_order"):
        loading.load_warehouse(spark, str(tmp_path / "star"))


def test_reloading_catalog_overwrites_tables(spark, star_zone, star_rows):
    for _ in range(2):
        row_counts = dict(loading.load_warehouse(spark, star_zone.folder).collect())
        assert row_counts == {name: len(rows) for name, rows in star_rows.items()}
    assert_same_rows(
        spark.sql("SELECT * FROM tillsight.fact_reviews"), star_rows["fact_reviews"]
    )


def test_raw_profile_counts_rows_duplicates_and_missing_values(spark, odd):
    profile = {
        (row["table_name"], row["column_name"]): row
        for row in collect_rows(loading.profile_raw_tables(spark, odd))
    }
    assert len(profile) == 46
    for name, rows in generate_edge_case_exports().items():
        for field, values in build_export_table(name, rows).to_pydict().items():
            stats = profile[name, field]
            assert (stats["row_count"], stats["duplicate_rows"]) == (
                len(rows),
                len(rows) - len(set(rows)),
            )
            assert stats["missing_count"] == sum(
                value in (None, "") or value != value for value in values
            )


def test_raw_relationship_validation_reports_orphan_keys(spark, odd):
    report_df = loading.validate_raw_relationships(spark, odd)
    assert_same_rows(
        report_df.drop("sample_orphans"), run_reference_query(odd, "orphan_key_counts")
    )
    assert column(report_df.filter("key_column = 'seller_id'"), "sample_orphans") == [
        ["", "gone"]
    ]


def test_approx_monthly_counts_are_within_tolerance(spark, sample):
    exact_by_month = {
        (row["year"], row["month"]): row
        for row in run_reference_query(sample, "monthly_distinct_counts")
    }
    estimates = collect_rows(reports.approx_monthly_kpis(spark, sample))
    assert len(estimates) == len(exact_by_month)
    for row in estimates:
        expected = exact_by_month[row["year"], row["month"]]
        assert row["total_items"] == expected["total_items"]
        for entity in ("orders", "customers", "products", "sellers"):
            assert row[f"approx_{entity}"] == pytest.approx(
                expected[entity], rel=0.05, abs=2
            )


def test_high_cardinality_estimates_are_independent_of_row_order(spark):
    def estimate_order_count(range_df):
        id_columns = dict.fromkeys(["order_id", *LINE_IDS], col("id").cast("string"))
        lines_df = range_df.withColumns(
            id_columns | {"order_date": lit("2023-01-01").cast("date")}
        )
        return approximate_monthly_kpis(lines_df).first().approx_orders

    ascending = estimate_order_count(spark.range(0, 90_000, 1, 1))
    descending = estimate_order_count(spark.range(89_999, -1, -1, 1))
    assert ascending == descending == pytest.approx(90_000, rel=0.05)


def test_normalizes_column_names_and_rejects_missing_columns(spark, tmp_path):
    sellers = build_export_table("raw_sellers", [("s1", 1, "Orel", "AA")])
    unnormalized = sellers.rename_columns(
        [" Seller ID ", "SELLER_ZIP_CODE_PREFIX", "seller city", "seller_state"]
    )
    pq.write_table(unnormalized, table_path(tmp_path, "raw_sellers"))
    assert tables.dim_seller(spark, str(tmp_path)).first() == (1, "s1", 1, "Orel", "AA")

    pq.write_table(
        sellers.drop_columns("seller_city"), table_path(tmp_path, "raw_sellers")
    )
    with pytest.raises(DataQualityError, match="seller_city"):
        tables.dim_seller(spark, str(tmp_path))


def test_upsert_preserves_surrogate_keys_and_ignores_incomplete_version(
    spark, tmp_path
):
    old_rows = [
        ("same", None, "placed"),
        ("moved", "c1", "placed"),
        ("cleared", "c2", "placed"),
        ("omitted",),
    ]
    new_rows = [
        old_rows[0],
        ("moved", "c1", "delivered"),
        ("cleared", None, "placed"),
        ("fresh",),
        ("fresh",),
        ("later",),
    ]
    old_source, new_source = (
        write_exports(tmp_path / name, {"raw_orders": rows})
        for name, rows in (("old", old_rows), ("new", new_rows))
    )
    dimension = VersionedTable(spark, tmp_path / "dim_order")
    before = collect_by_key(
        tables.upsert_dim_order(spark, old_source, dimension.folder), "order_id"
    )

    # Simulate the partial output of an interrupted write.
    (tmp_path / "dim_order" / "version=1").mkdir()
    (tmp_path / "dim_order" / "version=1" / "part-0.parquet").write_text("cut short")
    assert dimension.latest().count() == 4

    after = collect_by_key(
        tables.upsert_dim_order(spark, new_source, dimension.folder), "order_id"
    )
    assert {order_id: row["change_type"] for order_id, row in after.items()} == {
        "same": "unchanged",
        "omitted": "unchanged",
        "moved": "updated",
        "cleared": "updated",
        "fresh": "inserted",
        "later": "inserted",
    }
    assert all(
        after[order_id]["order_key"] == row["order_key"]
        for order_id, row in before.items()
    )
    assert {after["fresh"]["order_key"], after["later"]["order_key"]} == {5, 6}
    assert (after["cleared"]["customer_id"], after["moved"]["order_status"]) == (
        None,
        "delivered",
    )

    stored_rows = collect_rows(dimension.latest())
    assert set(
        column(
            tables.upsert_dim_order(spark, new_source, dimension.folder), "change_type"
        )
    ) == {"unchanged"}
    assert_same_rows(dimension.latest(), stored_rows)
