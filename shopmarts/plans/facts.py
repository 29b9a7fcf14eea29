"""The order-line fact: one row per line and matching order header and product.

Lines whose order is NULL or unknown are dropped (inner join); a line
whose product is unknown keeps a NULL cost.  Repeated order or product
rows multiply lines, as the landing data is never de-duplicated.  Money
stays in exact decimals: ``decimal(18,4)`` inputs give ``decimal(38,4)``
amounts, and any NULL operand gives NULL.

The calendar key is computed from the order date with the calendar's
bounds instead of joining the calendar table: the same result with no
join at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.calendar import CALENDAR_END, CALENDAR_START, calendar_date_key

AMOUNT_TYPE = "decimal(38,4)"

FACT_COLUMNS = [
    "item_id",
    "order_id",
    "customer_id",
    "product_id",
    "date_key",
    "channel_key",
    "order_status",
    "quantity",
    "unit_price",
    "discount_amount",
    "gross_revenue",
    "net_revenue",
    "cost_of_goods",
    "gross_margin",
    "_loaded_at",
]


def order_headers(stg_orders: DataFrame) -> DataFrame:
    """The header columns a fact row takes from its order."""
    return stg_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("channel").alias("channel_key"),
        "order_date",
        "order_ts",
    )


def product_costs(dim_product: DataFrame) -> DataFrame:
    return dim_product.select("product_id", "cost_price")


def build_fact(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    dim_product: DataFrame,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
    with_order_ts: bool = False,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Attach header, calendar key and product cost to each line; compute the amounts.

    ``with_order_ts`` adds when the order was placed.  ``segments``, customer ids
    with their ``customer_segment``, adds this column; a line appears once per row
    of its customer there, or once without a segment.
    """
    lines = stg_order_items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount", "_loaded_at"
    )
    headers, costs = order_headers(stg_orders), product_costs(dim_product)
    if segments is None:
        with_cost = lines.join(headers, "order_id", "inner").join(costs, "product_id", "left")
    else:
        # Segments join the headers, which are fewer and narrower than lines.  The
        # join by order comes last, so that counting orders needs no other shuffle.
        headers = headers.join(segments, "customer_id", "left")
        with_cost = lines.join(costs, "product_id", "left").join(headers, "order_id", "inner")
    gross = (F.col("quantity") * F.col("unit_price")).cast(AMOUNT_TYPE)
    net = (gross - F.col("discount_amount")).cast(AMOUNT_TYPE)
    cogs = (F.col("cost_price") * F.col("quantity")).cast(AMOUNT_TYPE)
    return with_cost.select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        calendar_date_key(F.col("order_date"), calendar_start, calendar_end).alias("date_key"),
        "channel_key",
        "order_status",
        "quantity",
        "unit_price",
        "discount_amount",
        gross.alias("gross_revenue"),
        net.alias("net_revenue"),
        cogs.alias("cost_of_goods"),
        (net - cogs).cast(AMOUNT_TYPE).alias("gross_margin"),
        "_loaded_at",
        *(["order_ts"] if with_order_ts else []),
        *(["customer_segment"] if segments is not None else []),
    )
