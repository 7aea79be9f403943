"""Small marketplace test datasets. All ids, locations and comments are synthetic, and many are deliberately invalid."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.sources.schemas import EXPORT_COLUMNS
from tillsight.sources.store import table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2023-02-30 10:00:00",
    "2023-02-03",
    "2023-02-03 10:00:00 ",
    "0000-00-00 00:00:00",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "NaN",
    "Infinity",
    "12,90",
    "1d",
    " 7.5 ",
    "1e2",
    ".5",
    "+3.",
    "-20.00",
    "0",
    "10.005",
]
EDGE_CASE_COMMENTS = [
    None,
    "",
    ' a "quoted", line\nbreak ',
    "back\\slash\\",
    "carriage\r\nreturn",
    "#hash",
    "😀" * 3000,
]
STATES = ["AA", "AA", "AA", "BB", "aa", "Unknown", "", "～", "😀", None]
CITIES = ["Orel", "orel", "Orel ", "Café", "Café", None]
CATEGORY_TRANSLATIONS = [
    ("c0", "toys"),
    ("c1", "toys"),
    ("c2", "Unknown"),
    ("c3", None),
    ("c4", "Tools"),
    ("unsold", "hats"),
]


def build_export_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with the named export's schema. Omitted trailing columns are filled with nulls."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in EXPORT_COLUMNS[name].items()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_exports(output_dir: Path, exports: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all eight exports as Parquet and return the directory. Omitted exports are written as empty tables."""
    output_dir.mkdir(exist_ok=True)
    for name in EXPORT_COLUMNS:
        pq.write_table(
            build_export_table(name, exports.get(name, [])),
            table_path(output_dir, name),
        )
    return str(output_dir)


def generate_edge_case_exports(n_orders: int = 420) -> dict[str, list[tuple]]:
    """Generate about two years of orders with a missing month, key skew, large baskets, ties, duplicates and malformed values."""
    rng = random.Random(7)

    def maybe_corrupt(value: object, replacements: Sequence = (None,)) -> object:
        return value if rng.random() > 0.08 else rng.choice(replacements)

    def make_timestamp(start: datetime.datetime, days: float) -> str | None:
        return maybe_corrupt(
            f"{start + datetime.timedelta(days=days):%Y-%m-%d %H:%M:%S}",
            EDGE_CASE_TIMESTAMPS,
        )

    def make_amount(max_amount: int) -> str | None:
        return maybe_corrupt(f"{rng.uniform(1, max_amount):.2f}", EDGE_CASE_AMOUNTS)

    def make_skewed_id(prefix: str, cardinality: int) -> str | None:
        return maybe_corrupt(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}",
            [None, "", "gone"],
        )

    def make_product(i: int) -> tuple:
        counts = [maybe_corrupt(rng.randint(1, 60)) for _ in range(3)]
        sizes = [
            maybe_corrupt(rng.randint(0, 80) / 2, [None, math.nan]) for _ in range(4)
        ]
        return f"p{i}", maybe_corrupt(f"c{i % 6}"), *counts, *sizes

    def make_location() -> tuple:
        return (
            maybe_corrupt(rng.randrange(99_999)),
            rng.choice(CITIES),
            rng.choice(STATES),
        )

    exports = {
        name: []
        for name in ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")
    } | {
        "raw_customers": [
            (f"c{i}", make_skewed_id("u", 200), *make_location()) for i in range(300)
        ],
        "raw_products": [make_product(i) for i in range(220)],
        "raw_sellers": [(f"s{i}", *make_location()) for i in range(14)],
    }
    for i in range(n_orders):
        order_id, month = f"o{i}", rng.choice(
            [month for month in range(22) if month != 9]
        )
        purchased_at = datetime.datetime(
            2022 + month // 12, month % 12 + 1, rng.randint(1, 28), rng.randrange(24)
        )
        if i % 4 == 0:
            purchased_at = datetime.datetime(2023, 7, 31, 23, 59, 59)
        timestamps = [
            make_timestamp(purchased_at, days)
            for days in (0, 0.1, 1, rng.uniform(-1, 20), rng.randint(8, 25))
        ]
        exports["raw_orders"].append(
            (
                order_id,
                make_skewed_id("c", 300),
                maybe_corrupt("delivered", [None, "Delivered", ""]),
                *timestamps,
            )
        )

        large_basket = {3: range(200), 5: range(60, 215)}.get(i)
        basket = (
            [f"p{index}" for index in large_basket]
            if large_basket
            else [make_skewed_id("p", 25) for _ in range(rng.randrange(5))]
        )
        for position, product_id in enumerate(basket, start=1):
            exports["raw_order_items"].append(
                (
                    order_id,
                    position,
                    product_id,
                    make_skewed_id("s", 14),
                    make_amount(200),
                    make_amount(30),
                )
            )
        for position in range(1, rng.choice([1, 2, 2, 2, 4])):
            payment_type = rng.choice(["card", "card", "Card", "slip", None])
            instalments = maybe_corrupt(
                str(rng.randint(0, 12)), [None, "3x", "2.5", "2.0", "1e1", "9999999999"]
            )
            exports["raw_payments"].append(
                (order_id, position, payment_type, instalments, make_amount(400))
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
            score = maybe_corrupt(rng.choice([1, 2, 3, 4, 5, 5]), [None, 0, 10])
            comments = rng.choice(EDGE_CASE_COMMENTS), rng.choice(EDGE_CASE_COMMENTS)
            exports["raw_reviews"].append(
                (
                    f"r{i // 2}",
                    order_id,
                    score,
                    *comments,
                    maybe_corrupt(purchased_at),
                    maybe_corrupt(purchased_at),
                )
            )

    del exports["raw_orders"][10:16]
    for rows in exports.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 2)
        rng.shuffle(rows)
    return exports | {"raw_translation": CATEGORY_TRANSLATIONS}
