"""Display formatting of money and counts."""

from pyspark.sql import functions as F

from ordermart.functions.display import money, whole_number


def test_money_and_counts(spark):
    df = spark.createDataFrame([(1234.5,), (-1234.5,), (0.0,), (0.125,), (2.5,), (3.5,), (1234567.891,)], "v double")
    got = [tuple(r) for r in df.select(money(F.col("v")), money(F.col("v"), 0)).collect()]
    assert got == [
        ("₹1,234.50", "₹1,234"), ("₹-1,234.50", "₹-1,234"), ("₹0.00", "₹0"), ("₹0.12", "₹0"),
        ("₹2.50", "₹2"), ("₹3.50", "₹4"), ("₹1,234,567.89", "₹1,234,568"),
    ]
    n = spark.createDataFrame([(1234,), (0,), (-5,)], "n bigint").select(whole_number(F.col("n"))).collect()
    assert [r[0] for r in n] == ["1,234", "0", "-5"]
