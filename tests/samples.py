"""Small input tables for tests. All names, contact details and malformed values are synthetic."""

import csv
import io
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.plans.warehouse import Warehouse

TABLE_SCHEMAS = {
    "customer_transactions": schemas.LANDING_SCHEMA,
    "transaction_feed": schemas.FEED_SCHEMA,
    "csv_files": schemas.EXPORT_FILES_SCHEMA,
    "csv_lines": schemas.EXPORT_LINES_SCHEMA,
    "check_rules": schemas.RULES_SCHEMA,
}

HEADER = ",".join(schemas.SOURCE_COLUMNS)

# Falls in a DST gap: 02:30 doesn't exist in New York on this date.
LAST_LOAD = datetime(2025, 3, 9, 2, 30, 0, 500)


def make_sale(transaction_id: str | None, **overrides) -> dict:
    """Build a valid source row. Each transaction ID gets a distinct customer unless overridden."""
    return {
        "transaction_id": transaction_id,
        "customer_id": 1.0,
        "transaction_date": "2024-01-15",
        "product_id": "7",
        "product_name": "Lamp",
        "quantity": 2.0,
        "price": "10.50",
        "tax": "1.25",
        "customer_first_name": "Ada",
        "customer_last_name": "Quill",
        "customer_email": f"ada{transaction_id}@shop.example",
        "customer_phone": f"+999-555-01{transaction_id}",
        "customer_country": "Norland",
        "customer_city": "Eastport",
        **overrides,
    }


def landed(transaction_id: str, hours: float = 0, **overrides) -> dict:
    return make_sale(
        transaction_id, load_timestamp=LAST_LOAD + timedelta(hours=hours), **overrides
    )


def make_feed_row(
    feed_id: int, transaction_id: str | None, hours: float = 1, **overrides
) -> dict:
    return make_sale(
        transaction_id,
        feed_id=feed_id,
        delivered_at=LAST_LOAD + timedelta(hours=hours),
        **overrides,
    )


def long_names(seed: int) -> dict:
    """Generate a customer's first and last name, which total 200 bytes and compress poorly."""
    hex_digits = random.Random(seed).randbytes(100).hex()
    return {
        "customer_first_name": hex_digits[:100],
        "customer_last_name": hex_digits[100:],
    }


def csv_line(row: dict, columns=schemas.SOURCE_COLUMNS) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row[name] for name in columns)
    return buffer.getvalue()


def write_export(path: Path, hours: float, *lines: str) -> None:
    """Write a CSV export and set its received time (mtime) to `hours` after the last load."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    received_at = (LAST_LOAD.replace(tzinfo=UTC) + timedelta(hours=hours)).timestamp()
    os.utime(path, (received_at, received_at))


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def seed_landing(warehouse: Warehouse, *rows: dict) -> None:
    warehouse.landing.table.replace(
        make_df(warehouse.spark, list(rows), schemas.LANDING_SCHEMA)
    )


def upsert_feed_rows(warehouse: Warehouse, *rows: dict) -> None:
    warehouse.landing.upsert_feed(
        make_df(warehouse.spark, list(rows), schemas.FEED_SCHEMA)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


_BLANKS = [None, "", "   ", "N/A", "\t"]
_AMOUNTS = [
    *(
        "19.99",
        "-4.005",
        ".5",
        "7.",
        "+1E2",
        "0.00005",
        "99999999999999.9999",
        "100000000000000",
        "1e-999999999",
    ),
    *(
        "0e99",
        "$9.5",
        "9,5",
        "2.5d",
        "NaN",
        "-",
        "12\n",
        " 3 ",
        "Two Hundred",
        "minus-six",
        "-six",
        "one  two",
    ),
]
_EDGE_CASE_VALUES = {
    "customer_id": [None, float("nan"), 0.0, -0.0, 2.0, 3.5, float("inf")],
    "transaction_date": [
        *(
            "2024-02-29",
            "05-06-2023",
            "13/01/2024",
            "01/13/2024",
            "2023/01/15",
            "15-07-69",
            "15-07-70",
            " 2024-01-20 ",
        ),
        *(
            "2023-12-31 23:59:59",
            "2023-12-31 24:00:00",
            "2023-02-29",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
        ),
        *(
            "9999-12-31",
            "2019-12-31",
            "2024-01-15\n",
            "٢٠٢٤-٠١-١٥",
            "2024-1-5",
            *_BLANKS,
        ),
    ],
    "product_id": ["P7", "007", *_BLANKS],
    "product_name": [
        " Lamp ",
        "lamp",
        'Shelf 12", oak',
        "back\\slash",
        "🧰" * 100,
        "two\nlines",
        "#1",
        *_BLANKS,
    ],
    "quantity": [
        None,
        None,
        None,
        float("nan"),
        float("-inf"),
        0.5,
        1.5,
        2.5,
        -2.5,
        2147483647.4,
        2147483647.5,
    ],
    "price": _AMOUNTS + _BLANKS,
    "tax": _AMOUNTS + _BLANKS,
    "customer_first_name": ["Ada-Lee", "ADA", "Zoë", "Zoe\u0308", "Ａ", "😀", *_BLANKS],
    "customer_last_name": ["Lee-Quill", "O'Neil", *_BLANKS],
    "customer_email": [
        "ada@shop.example",
        "ADA@Shop.example",
        "É@shop.example",
        "é@shop.example",
        "none",
        *_BLANKS,
    ],
    "customer_phone": ["+999 555 0100", "9995550100", "555-0199", "123456", *_BLANKS],
    "customer_country": ["Sudmark", "norland", "Bay-Norland", *_BLANKS],
    "customer_city": ["Eastport-Bay", "Westport", *_BLANKS],
}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a few hundred rows with edge-case values, duplicate keys, tied timestamps and malformed files."""
    rng = random.Random(seed)
    ids = [
        f"{prefix}{number}" for prefix in ("", "T", "00", " ") for number in range(80)
    ]

    def random_overrides() -> dict:
        shared_contact = (
            {"customer_email": "ada@shop.example", "customer_phone": "+999-555-0100"}
            if rng.random() < 0.6
            else {}
        )
        return shared_contact | {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.3
        }

    def random_ingest_overrides() -> dict:
        return random_overrides() | rng.choice(
            [{}] * 12 + [{"tax": "1" * 21}, {"customer_city": "🧰" * 101}]
        )

    landing_rows = [
        landed(txn_id, rng.choice([0, -1, -1, -900, -9000]), **random_overrides())
        for txn_id in ids[:260]
    ]
    duplicate_contact = {"customer_email": "twin@shop.example", "customer_phone": None}
    landing_rows += [
        landed(
            "split1",
            customer_first_name="Ada-Lee",
            customer_city="Eastport-Bay",
            **duplicate_contact,
        ),
        landed(
            "split2",
            customer_last_name="Lee-Quill",
            customer_country="Bay-Norland",
            **duplicate_contact,
        ),
        landed("marker", product_name="_dbt_utils_surrogate_key_null_"),
        landed(
            "unvalued",
            product_name="Never counted",
            quantity=None,
            transaction_date="2024-04-01",
        ),
    ]
    hour_offsets = [-2, 0, 1e-9 / 3.6, 0.25, 0.25, 1, 1, 2, 30]
    feed_rows = [
        make_feed_row(
            i,
            rng.choice([None, *ids[200:290]]),
            rng.choice(hour_offsets),
            **random_ingest_overrides(),
        )
        for i in range(220)
    ]
    feed_rows += rng.sample(feed_rows, 25)
    rng.shuffle(feed_rows)

    def random_csv_lines(columns, count: int) -> list[str]:
        rows = (
            make_sale(rng.choice([None, *ids[230:280]]), **random_ingest_overrides())
            for _ in range(count)
        )
        return [csv_line(row, columns).replace("\n", " ") for row in rows]

    reversed_columns = schemas.SOURCE_COLUMNS[::-1]
    partial_columns = ("quantity", "transaction_id", "price")
    raw_quantities = ["1e999", "NaN", " 1", "two", "+.5e1", '""', '"3"']
    exports = [
        [HEADER, *random_csv_lines(schemas.SOURCE_COLUMNS, 45), "", HEADER, "1,2", " "],
        [
            "",
            "\ufeff" + ",".join(f'"{name}"' for name in reversed_columns),
            *random_csv_lines(reversed_columns, 20),
        ],
        [
            ",".join(partial_columns),
            *random_csv_lines(partial_columns, 30),
            '1,a"b,2',
            '1,"a"b,2',
            '1,"open,2',
            '1,"""",","',
            "1,x,2,",
        ],
        [
            "transaction_id,quantity",
            *(f"n{i},{text}" for i, text in enumerate(raw_quantities)),
        ],
        ["transaction_id,tax", *(f"{txn_id}," for txn_id in ids[240:261])],
        ["transaction_id", "T3", "transaction_id", "brand new", '""'],
        ["transaction_id,price,price", "1,2,3"],
        ["Transaction_ID,price", "1,2"],
        ["price,tax", "1,2"],
        ['"transaction_id,price', "1,2"],
        [HEADER],
        ["nonsense"],
        [""],
        [],
        [HEADER, *random_csv_lines(schemas.SOURCE_COLUMNS, 10)],
    ]
    exports.insert(0, exports[2])
    file_rows = [
        {
            "file_id": file_id,
            "file_name": f"export{file_id % 5}.csv" + "x" * (file_id == 2),
            "received_at": LAST_LOAD + timedelta(hours=file_id % 3),
        }
        for file_id in range(len(exports) - 1)
    ]
    line_rows = [
        {"file_id": file_id, "line_no": 1 + 9_000 * line_index, "line_text": text}
        for file_id, export in enumerate(exports)
        for line_index, text in enumerate(export)
    ]
    rng.shuffle(line_rows)

    sources = ["customer_transactions", "transaction_feed"] * 4 + ["orders", None]
    fields = [
        "customer_id",
        "quantity",
        "price",
        "tax",
        "feed_id",
        "delivered_at",
        "load_timestamp",
        "Price",
        None,
    ]
    rule_rows = [
        {
            "rule_id": rule_id,
            "source_name": rng.choice(sources),
            "field_name": rng.choice(fields),
            "check_kind": rng.choice(
                ["not_null", "unique", *["relationships"] * 4, "range", None]
            ),
            "parent_source": rng.choice(sources),
            "parent_field": rng.choice(fields),
            "error_over": rng.choice([None, -1, 0, 5, 1000]),
        }
        for rule_id in range(300)
    ]
    return dict(
        zip(
            TABLE_SCHEMAS,
            (landing_rows, feed_rows, file_rows, line_rows, rule_rows),
            strict=True,
        )
    )
