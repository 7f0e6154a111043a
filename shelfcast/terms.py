"""Key columns and time windows shared across the library.

A *pair* is a customer and an item. A *series* is a warehouse and an item. A *route* is a pair
together with the shipping warehouse. Features for an as-of date use earlier days only, and
labels use the ``HORIZON_DAYS`` days after it; the as-of date itself is excluded from both.
"""

PAIR_KEY = ("customer_id", "item_name")
SERIES_KEY = ("warehouse_id", "item_name")
ROUTE_KEY = ("customer_id", "item_name", "warehouse_id")
PAIR_DAY_KEY = (*PAIR_KEY, "order_date")
CUSTOMER_DATE_KEY = ("customer_id", "as_of_date")

HORIZON_DAYS = 14
TRAILING_DAYS = (7, 14, 30)
SEED = 42
