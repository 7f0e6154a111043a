"""Builders for small test input tables. All names, orders and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import TABLE_SCHEMAS

START_DATE = date(2025, 1, 1)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

# Names that differ only in case, whitespace or Unicode normalization form, or that need quoting in CSV.
EDGE_CASE_NAMES = [
    "Rice",
    "rice",
    " Rice ",
    "",
    'Plates 10", deep',
    "चावल",
    "Café",
    "Cafe\u0301",
    "back\\slash",
    "𝔸",
    "ｚ",
]


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_epoch_day(offset: int) -> int:
    return (day(offset) - date(1970, 1, 1)).days


def make_timestamp(offset: int, hours: float = 12) -> datetime:
    return datetime.combine(day(offset), time(), timezone.utc) + timedelta(hours=hours)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return folder


def order(
    order_id: int,
    offset: int,
    customer: int,
    warehouse: int = 1,
    amount: float | None = 10.0,
) -> dict:
    return {
        "order_id": order_id,
        "order_date": day(offset).strftime("%d/%m/%Y"),
        "customer_id": customer,
        "warehouse_id": warehouse,
        "amount": amount,
        "net_order_amount": amount,
    }


def line(order_id: int, item: str | None, quantity: float | None) -> dict:
    return {
        "order_item_id": order_id,
        "order_id": order_id,
        "item_name": item,
        "quantity": quantity,
    }


def write_purchases(folder: Path, purchases: list[tuple]) -> Path:
    """Write a single-line order for each (day offset, customer, warehouse, item, quantity) tuple."""
    return write_tables(
        folder,
        order_headers=[
            order(order_id, *purchase[:3])
            for order_id, purchase in enumerate(purchases)
        ],
        order_lines=[
            line(order_id, *purchase[3:]) for order_id, purchase in enumerate(purchases)
        ],
    )


def make_export_rows(
    file_id: int, file_kind: str, lines: list[str], first_line: int = 1
) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_kind": file_kind,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=first_line)
    ]


def to_csv_lines(columns: list[str], rows: list[dict]) -> list[str]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [columns, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue().splitlines()


def get_recurring_weekdays(customer: int) -> set[int]:
    """Return the day offsets, modulo 7, on which a customer orders in `write_recurring_purchases`."""
    return {customer % 7} if customer % 2 else {customer % 7, (customer + 3) % 7}


def get_recurring_quantity(customer: int) -> float:
    return 2.0 + 5 * (customer % 5)


def write_recurring_purchases(
    folder: Path, num_customers: int = 42, num_days: int = 126
) -> Path:
    """Write fixed-quantity orders on fixed weekdays, plus two edge-case orders. Every sixth customer churns."""
    headers, lines = [], []
    for customer in range(num_customers):
        active_days = 25 + customer if customer % 6 == 5 else num_days
        for offset in range(active_days):
            if offset % 7 in get_recurring_weekdays(customer):
                quantity = get_recurring_quantity(customer)
                headers.append(
                    order(
                        len(headers), offset, customer, 1 + customer % 3, 20 * quantity
                    )
                )
                lines.append(
                    line(
                        headers[-1]["order_id"], EDGE_CASE_NAMES[customer % 5], quantity
                    )
                )
    headers.append(order(len(headers), num_days - 1, 0, 9, None))
    lines += [
        line(headers[-1]["order_id"], "first bought today", 500.0),
        line(0, None, None),
    ]
    headers.append(order(len(headers), num_days - 3, 1, 8))
    lines.append(line(headers[-1]["order_id"], "unseen in training", 4.0))
    return write_tables(folder, order_headers=headers, order_lines=lines)


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            0.0,
            -12.5,
            99999.99,
            250.1,
            250.1,
            *(rng.randrange(1, 90000) / 100 for _ in range(8)),
        ]
    )


def _quantity(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            0.0,
            -3.0,
            3.0,
            3.0,
            0.25,
            1500.0,
            *(float(rng.randrange(1, 40)) for _ in range(20)),
        ]
    )


def _make_edge_case_orders(rng: random.Random, num_days: int) -> list[dict]:
    headers = []
    for order_id in range(330):
        customer = 1 if rng.random() < 0.4 else rng.randrange(2, 12)
        row = order(
            order_id,
            rng.randrange(3, num_days - 2),
            customer,
            rng.choice([1, 1, 1, 2, 2, 7]),
            _random_amount(rng),
        )
        row |= {
            "discount": _random_amount(rng),
            "profit": _random_amount(rng),
            "order_status": rng.choice(["Open", "OPEN", None]),
        }
        row |= {
            "customer_name": rng.choice(["CAFÉ Nord", "café nord", ""]),
            "entered_at": make_timestamp(order_id % num_days),
        }
        headers.append(row)
        duplicate_overrides = [
            {},
            {"warehouse_id": 3},
            {"customer_id": 12},
            {"order_date": "5/2/2025"},
        ]
        headers += [
            row | override for override in duplicate_overrides if rng.random() < 0.03
        ]
    invalid_dates = [
        None,
        "",
        "31/02/2025",
        "1/1/25",
        " 1/1/2025",
        "1/1/2025\n",
        "١/١/2025",
        "2025-01-01",
        "1/1/0000",
    ]
    headers += [
        order(header_id, 0, 13) | {"order_date": text}
        for header_id, text in enumerate(invalid_dates, start=330)
    ]
    return [*headers, order(900, 0, 2), order(901, num_days - 1, 14, 5, None)]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(800):
        item = "Rice" if rng.random() < 0.4 else rng.choice([None, *EDGE_CASE_NAMES])
        amounts = {
            name: _random_amount(rng)
            for name in ("price_per_unit", "amount", "discount_amount", "profit")
        }
        lines += [
            line(rng.randrange(345), item, _quantity(rng)) | amounts
        ] * rng.choice([1] * 15 + [2])
    return [*lines, line(5, "only returned", -2.0), line(6, "only null", None)]


def _make_edge_case_exports(
    rng: random.Random, headers: list[dict], lines: list[dict]
) -> list[dict]:
    rows = []
    malformed_values = ["x", "1e5", "-", "1.", " 1", "9" * 19, "31/4/2025", None]
    for file_id in range(8):
        file_kind, table, records = (
            ("lines", "order_lines", lines)
            if file_id % 2
            else ("orders", "order_headers", headers)
        )
        columns = rng.sample(list(TABLE_SCHEMAS[table]), len(TABLE_SCHEMAS[table]))
        columns += {2: ["remark"], 4: ["order_id"]}.get(file_id, [])
        sampled = [
            record | {"order_id": rng.randrange(320, 360)}
            for record in rng.sample(records[:300], 40)
        ]
        sampled += [
            record | {rng.choice(columns): rng.choice(malformed_values)}
            for record in sampled[:20]
        ]
        csv_lines = to_csv_lines(columns, sampled)
        rows += make_export_rows(
            file_id,
            file_kind,
            [*csv_lines, "", " ", csv_lines[0], "1,2", csv_lines[1] + ","],
            2 if file_id == 5 else 1,
        )
    return rows


def make_edge_case_feed(num_days: int = 40) -> list[dict]:
    """Generate messages in arrival order, including late, future-dated, incomplete and duplicate ones."""
    rng, feed = random.Random(3), []
    for line_id in range(400):
        offset = rng.choice(
            [offset for offset in range(num_days) if not 18 <= offset <= 23]
        )
        message = line(
            line_id // 2, rng.choice([None, *EDGE_CASE_NAMES[:4]]), _quantity(rng)
        ) | {
            "order_item_id": line_id,
            "order_date": None if line_id % 53 == 0 else day(offset),
            "customer_id": rng.choice([1, 1, 2, 3]),
            "warehouse_id": rng.choice([1, 2]),
        }
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            feed.append(
                message
                | {
                    "received_at": make_timestamp(
                        offset, rng.choice([-1, 0, 9, 9, 9, 30, 71.99, 72, 400])
                    )
                }
            )
    return sorted(feed, key=lambda message: message["received_at"])


def write_edge_case_tables(folder: Path, num_days: int = 70) -> Path:
    """Write all six input tables with nulls, duplicates, conflicting keys, ties, and skew on one customer and item."""
    rng = random.Random(7)
    headers = _make_edge_case_orders(rng, num_days)
    lines = _make_edge_case_lines(rng)
    as_of_dates = [day(offset) for offset in (-5, 1, 30, num_days - 15, num_days - 14)]
    planned_quantities = [
        {
            "customer_id": customer,
            "item_name": item,
            "as_of_date": as_of_date,
            "warehouse_id": rng.choice([1, 2, 8]),
        }
        | {
            "planned_quantity": rng.choice(
                [None, -1.5, -0.0001, 0.125, 0.375, 2.0625, _quantity(rng)]
            )
        }
        for as_of_date in as_of_dates
        for customer in (1, 2, 3, 4, 99)
        for item in [*EDGE_CASE_NAMES[:6], "never sold"]
    ]
    score_rows = []
    for as_of_date in as_of_dates:
        for customer in (*range(1, 10), 99):
            for model in ("tied", "Tied", "a/b"):
                day_scores = [
                    rng.choice([0.0, 0.05, 0.29, 0.5, 0.57, 1.0, rng.random()])
                    for _ in range(14)
                ]
                score_rows.append(
                    {
                        "customer_id": customer,
                        "as_of_date": as_of_date,
                        "model_name": model,
                    }
                    | {
                        "expected_orders": rng.choice(
                            [None, -0.4, 0.5, 2.5, 3.5, 15.2, 14 * rng.random()]
                        )
                    }
                    | {
                        "day_scores": rng.choice(
                            [
                                None,
                                [],
                                day_scores[1:],
                                [None, *day_scores[1:]],
                                [0.0] * 14,
                                *[day_scores] * 12,
                            ]
                        )
                    }
                )
    return write_tables(
        folder,
        order_headers=headers,
        order_lines=lines,
        export_rows=_make_edge_case_exports(rng, headers, lines),
        line_feed=make_edge_case_feed(),
        planner_quantities=planned_quantities,
        planner_day_scores=score_rows,
    )
