"""Dashboard reports over the lines that pass each filter request.

Every report takes ``m``, a source of per-request measures by group (see
:mod:`ordermart.operators.request_measures`): ``m.grouped(keys)`` returns
``request_id``, the keys, the summed ``net_amount``, ``gross_amount``,
``discount_amount`` and ``qty`` (or those named in ``sums``), and the distinct ``orders``.

Group-bys drop groups with a NULL key, sums skip NULLs and show 0 when
nothing is left. Money is summed exactly as decimals and converted to double
only for output. Top-k lists rank within each request with a window; Spark
applies the rank limit per partition before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.display import money, whole_number


def _revenue(col: str = "net_amount") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("double")


def _exact(col: str = "net_amount") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0))


def _present(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def _rank(df: DataFrame, order: list[F.Column], name: str = "position") -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def kpis(m, requests: DataFrame) -> DataFrame:
    """One row of headline figures per request, zeros when nothing matched."""
    agg = m.grouped([])
    j = requests.select("request_id").join(agg, "request_id", "left")
    net = _revenue()
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return j.select(
        "request_id",
        net.alias("net_revenue"),
        _revenue("gross_amount").alias("gross_revenue"),
        orders.alias("total_orders"),
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("total_qty"),
        F.when(orders > 0, net / orders).otherwise(F.lit(0.0)).alias("avg_order_value"),
        _revenue("discount_amount").alias("discount_amount"),
    )


KPI_LABELS = (
    "Net Revenue", "Gross Revenue", "Total Orders", "Total Quantity", "AOV (Avg. Order Value)", "Discount Amount",
)


def formatted_kpis(k: DataFrame) -> DataFrame:
    """Six display rows per request: label and formatted value."""
    values = [
        money(F.col("net_revenue")), money(F.col("gross_revenue")), whole_number(F.col("total_orders")),
        whole_number(F.col("total_qty")), money(F.col("avg_order_value")), money(F.col("discount_amount")),
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("kpi_order"), F.lit(label).alias("label"), v.alias("value"))
        for i, (label, v) in enumerate(zip(KPI_LABELS, values))
    ])
    return k.select("request_id", F.explode(rows).alias("_r")).select(
        "request_id", F.col("_r.kpi_order").cast("int").alias("kpi_order"), "_r.label", "_r.value"
    )


def revenue_trend(m) -> DataFrame:
    g = _present(m.grouped(["full_date"], sums=["net_amount"]), ["full_date"])
    g = g.select("request_id", "full_date", _revenue().alias("revenue"), "orders")
    return _rank(g, [F.col("full_date")])


def _share(g: DataFrame) -> DataFrame:
    """Add each row's percentage of its request's total; NULL when the exact total is 0."""
    total = F.sum("_exact").over(Window.partitionBy("request_id"))
    return g.withColumn("share", F.when(total != 0, F.lit(100.0) * F.col("revenue") / total.cast("double")))


def cuisine_mix(m) -> DataFrame:
    g = _present(m.grouped(["cuisine"], orders=False, sums=["net_amount"]), ["cuisine"])
    g = _share(g.select("request_id", "cuisine", _revenue().alias("revenue"), _exact().alias("_exact")))
    return _rank(g, [F.col("_exact").desc(), F.col("cuisine")]).select("request_id", "cuisine", "revenue", "share", "position")


def channel_revenue(m) -> DataFrame:
    g = _present(m.grouped(["order_channel"], sums=["net_amount"]), ["order_channel"])
    g = g.select("request_id", "order_channel", _revenue().alias("revenue"), "orders", _exact().alias("_exact"))
    return _rank(g, [F.col("_exact"), F.col("order_channel")]).drop("_exact")


def top_menu_items(m, k: DataFrame, n: int = 5) -> DataFrame:
    keys = ["item_name", "cuisine"]
    g = _present(m.grouped(keys, sums=["net_amount", "qty"]), keys).select(
        "request_id", *keys, _revenue().alias("revenue"), F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("qty"),
        "orders", _exact().alias("_exact"),
    )
    ranked = _rank(g, [F.col("_exact").desc(), F.col("item_name"), F.col("cuisine")]).where(F.col("position") <= n)
    head = k.select("request_id", F.col("net_revenue").alias("_kpi"))
    return ranked.join(head, "request_id").select(
        "request_id", "item_name", "cuisine", "revenue", "qty", "orders",
        F.when(F.col("_kpi") != 0, F.lit(100.0) * F.col("revenue") / F.col("_kpi")).otherwise(F.lit(0.0)).alias("contribution"),
        "position",
    )


def top_restaurants(m, n: int = 6) -> DataFrame:
    keys = ["restaurant_name", "region"]
    g = _present(m.grouped(keys, sums=["net_amount"]), keys).select("request_id", *keys, _revenue().alias("revenue"), "orders", _exact().alias("_exact"))
    ranked = _rank(g, [F.col("_exact").desc(), F.col("restaurant_name"), F.col("region")])
    return ranked.where(F.col("position") <= n).drop("_exact")


def region_comparison(m) -> DataFrame:
    g = _present(m.grouped(["region"], sums=["net_amount"]), ["region"]).select(
        "request_id", "region", _revenue().alias("revenue"), "orders", _exact().alias("_exact")
    )
    return _rank(g, [F.col("_exact").desc(), F.col("region")]).drop("_exact")


def peak_days(m) -> DataFrame:
    keys = ["day_of_week", "weekday_number"]
    g = _present(m.grouped(keys, sums=["net_amount"]), keys)
    return g.select("request_id", "day_of_week", F.col("weekday_number").cast("int"), _revenue().alias("revenue"), "orders")


def loyalty_analysis(m) -> DataFrame:
    g = _present(m.grouped(["loyalty_tier"], sums=["net_amount"]), ["loyalty_tier"])
    g = _share(g.select("request_id", "loyalty_tier", _revenue().alias("revenue"), "orders", _exact().alias("_exact")))
    return _rank(g, [F.col("loyalty_tier")]).select("request_id", "loyalty_tier", "revenue", "orders", "share", "position")


EXPLORER_KEY = ["full_date", "restaurant_name", "item_name", "loyalty_tier", "region", "cuisine"]


def data_explorer(m, n: int = 7) -> DataFrame:
    order = [_exact().desc(), *[F.col(c) for c in EXPLORER_KEY]]
    g = _present(m.top_by_day(EXPLORER_KEY, n, order, sums=["net_amount", "qty"]), EXPLORER_KEY)
    g = g.select(
        "request_id", *EXPLORER_KEY, "orders", F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("quantity"),
        _revenue().alias("revenue"), _exact().alias("_exact"),
    )
    ranked = _rank(g, [F.col("_exact").desc(), *[F.col(c) for c in EXPLORER_KEY]])
    return ranked.where(F.col("position") <= n).select(
        "request_id", *EXPLORER_KEY, "orders", "quantity", "revenue", "position"
    )


EXPORT_HEADER = ("Date", "Restaurant", "Item", "Customer Tier", "Region", "Cuisine", "Orders", "Quantity", "Revenue")


def explorer_export_rows(explorer: DataFrame) -> DataFrame:
    """The explorer rows as display text, one per CSV data line."""
    return explorer.select(
        "request_id",
        F.col("position").alias("line_number"),
        F.date_format("full_date", "yyyy-MM-dd").alias("date"),
        F.col("restaurant_name").alias("restaurant"),
        F.col("item_name").alias("item"),
        F.col("loyalty_tier").alias("customer_tier"),
        "region",
        "cuisine",
        F.col("orders").cast("string").alias("orders"),
        F.col("quantity").cast("string").alias("quantity"),
        money(F.col("revenue"), 0).alias("revenue"),
    )
