"""What belongs together: accounts of one person, and products of one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.components import components
from shopmarts.session import written


def account_groups(stg_customers: DataFrame) -> DataFrame:
    """Customers connected by email addresses that they have used, directly or through others.

    Returns every distinct ``customer_id`` with ``group_id``, the smallest id of
    its group, and ``group_size``.  Missing and empty emails connect nobody.
    Every user of an address is linked with its smallest one only, so an address
    with many users gives as many links, not as many as there are pairs.
    """
    used = written(stg_customers.select("customer_id", "email").where("customer_id IS NOT NULL").distinct(), "accounts")
    shared = used.where("email != ''")
    first = shared.groupBy("email").agg(F.min("customer_id").alias("b"))
    connected = components(shared.join(first, "email").select(F.col("customer_id").alias("a"), "b"))
    customers = used.select("customer_id").distinct().join(connected, F.col("customer_id") == F.col("node"), "left")
    grouped = customers.select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def bought_together(sold: DataFrame) -> DataFrame:
    """Pairs of products that orders have in common, and how much more often than chance.

    ``sold`` has ``order_id`` and ``product_id``; repeated and incomplete rows
    don't count.  ``lift`` is 1 for two products that are bought independently.

    Baskets are joined with themselves rather than gathered, so Spark can split a
    huge order, and pairs are counted before they are shuffled.
    """
    baskets = written(sold.select("order_id", "product_id").dropna().distinct(), "baskets")
    n_orders = baskets.select("order_id").distinct().count()
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    together = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    counted = together.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
    counted = counted.join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
