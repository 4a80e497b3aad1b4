"""SQL access to the warehouse layers, and dashboard reports on changed or odd input."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.operators.reports import _share
from ordermart.plans import dashboard_jobs
from ordermart.plans.warehouse import Warehouse, register_views
from ordermart.sources.tables import read_table
from tests.conftest import TABLE_NAMES


def test_register_views_answers_sql(spark, tables_dir):
    wh = Warehouse.from_landed(spark, tables_dir)
    names = register_views(wh)
    assert {"fact_orders", "dim_date", "revenue_daily", "channel_performance"} <= set(names)
    total = spark.sql("SELECT sum(net_revenue) AS n FROM channel_performance").first().n
    direct = wh.channel_performance().agg({"net_revenue": "sum"}).first()[0]
    assert total == direct


def test_reports_follow_the_saved_requests(spark, tables_dir, scratch):
    for name in TABLE_NAMES[:-1]:
        os.symlink(f"{tables_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    requests = read_table(spark, tables_dir, "filter_requests").orderBy("request_id").limit(3)
    for n in (3, 1):
        requests.limit(n).write.mode("overwrite").parquet(f"{scratch}/filter_requests.parquet")
        assert dashboard_jobs.dashboard_kpis(spark, scratch).count() == n


def test_share_is_null_when_the_exact_total_is_zero(spark):
    """Revenues whose doubles do not add up to exactly 0."""
    rows = [(1, Decimal(x)) for x in ("0.1", "0.2", "-0.3")] + [(2, Decimal("1.0")), (2, Decimal("3.0"))]
    g = spark.createDataFrame(rows, "request_id int, _exact decimal(10,2)").withColumn("revenue", F.col("_exact").cast("double"))
    shares = [(r.request_id, r.share) for r in _share(g).collect()]
    assert sorted(shares, key=str) == [(1, None)] * 3 + [(2, 25.0), (2, 75.0)]
