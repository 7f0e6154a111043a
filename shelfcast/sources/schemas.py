"""Input table schemas."""

from __future__ import annotations

from collections.abc import Mapping

ORDER_HEADERS_SCHEMA = {
    "order_id": "bigint",
    "order_number": "string",
    "order_date": "string",
    "customer_id": "bigint",
    "customer_name": "string",
    "poc_name": "string",
    "warehouse_id": "bigint",
    "warehouse_name": "string",
    "amount": "double",
    "discount": "double",
    "net_order_amount": "double",
    "profit": "double",
    "order_status": "string",
    "entered_at": "timestamp",
}

ORDER_LINES_SCHEMA = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "order_number": "string",
    "item_name": "string",
    "quantity": "double",
    "invoiced_quantity": "double",
    "mrp": "double",
    "price_per_unit": "double",
    "amount": "double",
    "discount_amount": "double",
    "profit": "double",
}

EXPORT_ROWS_SCHEMA = {
    "file_id": "bigint",
    "file_kind": "string",
    "line_no": "int",
    "line_text": "string",
}

LINE_FEED_SCHEMA = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "order_date": "date",
    "customer_id": "bigint",
    "warehouse_id": "bigint",
    "item_name": "string",
    "quantity": "double",
    "received_at": "timestamp",
}

PLANNER_QUANTITIES_SCHEMA = {
    "customer_id": "bigint",
    "item_name": "string",
    "as_of_date": "date",
    "warehouse_id": "bigint",
    "planned_quantity": "double",
}

PLANNER_DAY_SCORES_SCHEMA = {
    "customer_id": "bigint",
    "as_of_date": "date",
    "model_name": "string",
    "expected_orders": "double",
    "day_scores": "array<double>",
}

TABLE_SCHEMAS = {
    "order_headers": ORDER_HEADERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "export_rows": EXPORT_ROWS_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "planner_quantities": PLANNER_QUANTITIES_SCHEMA,
    "planner_day_scores": PLANNER_DAY_SCORES_SCHEMA,
}

PURCHASE_DAYS_SCHEMA = {
    "customer_id": "bigint",
    "item_name": "string",
    "order_date": "date",
    "quantity": "double",
    "warehouse_id": "bigint",
}

# In addition to the input tables, jobs can read the purchase fact table written by an upstream job.
READABLE_TABLE_SCHEMAS = TABLE_SCHEMAS | {"purchase_days": PURCHASE_DAYS_SCHEMA}

ORDER_AMOUNT_COLUMNS = ("amount", "discount", "net_order_amount", "profit")
ORDER_NAME_COLUMNS = ("order_status", "warehouse_name", "customer_name", "poc_name")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
