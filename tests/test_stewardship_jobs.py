"""Jobs for data owners against plain SQL on the given tables, and shared contacts against a union-find."""

import os
import random

import pytest

from ordermart.operators.components import linked_groups
from ordermart.operators.contacts import customers_sharing_contacts
from ordermart.plans import stewardship_jobs, stewardship_jobs_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["missing_key_causes", "values_lost_in_loading", "restaurant_history"])
def test_job_matches_sql(spark, name):
    base = os.environ["TEST_DATA_DIR"]
    for folder in [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, f))]:
        tables = os.path.join(base, folder)
        assert_same_rows(getattr(stewardship_jobs, name)(spark, tables), getattr(stewardship_jobs_sql, f"{name.upper()}_SQL"), tables)


def _smallest(rows):
    """Each member's smallest linked member, by union-find."""
    parent = {m: m for m, _ in rows if m is not None}

    def top(m):
        while parent[m] != m:
            m = parent[m]
        return m

    first = {}
    for member, shared in rows:
        if member is not None and shared is not None:
            a, b = sorted((top(member), top(first.setdefault(shared, member))))
            parent[b] = a
    return {m: top(m) for m in parent}


def test_linked_groups_follow_chains_of_any_length(spark):
    pick = random.Random(7)
    names = [f"C{k:04}" for k in range(600)]
    pick.shuffle(names)
    chain = [(names[k + side], f"link {k}") for k in range(250) for side in (0, 1)]
    crowd = [(n, "desk") for n in names[300:400]]
    loose = [(pick.choice(names[400:]), pick.choice([None, f"x{pick.randrange(120)}"])) for _ in range(200)]
    rows = chain + crowd + loose + [(None, "desk"), (None, None), ("Z", None), ("Z", None)]
    found = linked_groups(spark.createDataFrame(rows, "member string, shared string")).collect()
    assert len(found) == len({r.member for r in found}) and {r.member: r.smallest for r in found} == _smallest(rows)


def test_contacts_that_link_customers(spark):
    # Invented customers and contacts.
    rows = [
        ("C3", "ann@x.example", "555"), ("C2", "ann@x.example", None), ("C2", None, "+1 (20) 555-0100"), ("c2", None, "12055501 00"),
        ("C9", "unknown", "555"), ("C8", "unknown", None), ("C7", None, None), (None, "ann@x.example", None), ("C3", "ann@x.example", "555"),
    ]
    found = customers_sharing_contacts(spark.createDataFrame(rows, "customer_id string, email string, phone string"))
    assert {tuple(r) for r in found.collect()} == {
        ("C2", "C2", 3), ("C3", "C2", 3), ("c2", "C2", 3), ("C7", "C7", 1), ("C8", "C8", 1), ("C9", "C9", 1)}
    assert customers_sharing_contacts(spark.createDataFrame([], "customer_id string, email string, phone string")).isEmpty()


def test_listings_apply_one_by_one_and_again(spark, tables_dir, scratch):
    history = stewardship_jobs.restaurant_history(spark, tables_dir, scratch)
    again = stewardship_jobs.restaurant_history(spark, tables_dir, scratch)
    assert sorted(map(str, history.collect())) == sorted(map(str, again.collect()))
    assert again.where("valid_to is null").groupBy("restaurant_id").count().where("count != 1").isEmpty()
