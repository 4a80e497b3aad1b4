"""Items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import stored

#: Items of one order that a task pairs at once; a larger order is dealt out in blocks of this size.
BLOCK = 1000


def items_ordered_together(stg_orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of items that share an order: ``item_a, item_b, orders_together, orders_a, orders_b, lift``.

    An order's items are distinct, so repeated lines and quantities change
    nothing. ``lift`` is how much more often than chance the pair occurs. An order
    with more than ``block`` items is dealt out by pairs of blocks, so that no task
    pairs a whole large order.
    """
    items = stg_orders.select("order_id", F.col("menu_item_id").alias("item")).dropna().distinct()
    items = stored(items, "order-items")
    orders = items.groupBy("item").agg(F.count("*").alias("n"))
    n_orders = items.agg(F.count_distinct("order_id")).first()[0]

    large = items.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = items.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "item")
    a, b = dealt.withColumnsRenamed({"item": "item_a", "own": "_a"}), dealt.withColumnsRenamed({"item": "item_b", "own": "_b"})
    # Items of one block meet wherever their block is dealt; they count only where it meets itself.
    once = (F.col("item_a") < F.col("item_b")) & ((F.col("low") == F.col("high")) | (F.col("_a") != F.col("_b")))
    pairs = a.join(b, ["order_id", "low", "high"]).where(once).groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))

    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(n_orders) / chance
    return pairs.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
