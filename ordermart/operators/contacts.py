"""Customers who share an e-mail or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.components import linked_groups

#: Phones with fewer digits are placeholders or fragments.
PHONE_DIGITS = 7


def customers_sharing_contacts(stg_customers: DataFrame) -> DataFrame:
    """One row per customer ID with the smallest ID of its group and the group's size.

    All versions of a customer count, so an old e-mail links too. Phones are compared by
    their digits; e-mails need an ``@``.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(F.col("email").contains("@"), F.concat(F.lit("e-mail "), "email")),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), digits)),
    )
    groups = linked_groups(stg_customers.select("customer_id", F.explode(contacts).alias("contact")))
    sizes = groups.groupBy("smallest").agg(F.count(F.lit(1)).alias("group_customers"))
    return groups.join(sizes, "smallest").select(F.col("member").alias("customer_id"), F.col("smallest").alias("group_id"), "group_customers")
