"""Saved dashboard filters: date range, facet resolution, options and matching.

A filter request holds a date range and one optional selection per facet
(region, restaurant name, cuisine, loyalty tier, order channel); NULL means
"All". Selections are checked in that facet order. A selection survives when
some dashboard line in the range carries it together with every other
current selection; otherwise it is reset to All, later checks see the reset
and earlier checks are not redone.

Everything here is a join, not a loop over requests:

* :func:`facet_index` lists, for each selection that some request can come to,
  the values that each other facet takes on its lines, and the days on which
  they occur as one bitmap a month. A request reads one entry per facet and
  compares the bitmaps with its range, whatever the range's length.
* :func:`match_requests` pairs requests with lines by joining on the month and
  the request's most selective selection, then checks the rest. The work is
  proportional to the matched pairs, never to requests x lines.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.dashboard import FACETS
from ordermart.session import stored

BIT = {f: 1 << i for i, f in enumerate(FACETS)}
ALL_MASKS = 1 << len(FACETS)

# Tasks that share the requests of one selection.
PARTS = 8

# Facets tried as the join pivot, most selective first.
PIVOT_ORDER = ("restaurant_name", "cuisine", "region", "loyalty_tier", "order_channel")


def _one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def request_ranges(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """Effective inclusive date range of each request.

    No dates: the first to the last date of the dashboard base (two scalar
    subqueries). One date: that day. Reversed ends are swapped.
    """
    lo_all = wide.select(F.min("full_date")).scalar()
    hi_all = wide.select(F.max("full_date")).scalar()
    d_from, d_to = F.col("date_from"), F.col("date_to")
    lo = (
        F.when(d_from.isNull() & d_to.isNull(), lo_all)
        .when(d_to.isNull(), d_from)
        .when(d_from.isNull(), d_to)
        .otherwise(F.least(d_from, d_to))
    )
    hi = (
        F.when(d_from.isNull() & d_to.isNull(), hi_all)
        .when(d_to.isNull(), d_from)
        .when(d_from.isNull(), d_to)
        .otherwise(F.greatest(d_from, d_to))
    )
    return requests.select("request_id", lo.alias("date_from"), hi.alias("date_to"), *FACETS)


# A month's days as one number: the month above, a bit for each day below.
_DAY = "shiftleft(1L, dayofmonth(full_date) - 1)"
_MONTH = "year({0}) * 12L + month({0})"
_ALL_DAYS = (1 << 31) - 1


def selection_of(cols: dict[str, Column]) -> Column:
    """The selected values of all facets as one join key; NULL where a facet is not selected."""
    return F.struct(*[cols.get(f, F.lit(None).cast("string")).alias(f) for f in FACETS])


def with_selections(df: DataFrame, masks: Iterable[int] = range(ALL_MASKS)) -> DataFrame:
    """Each row once per ``selection`` of its own facet values, for the given sets of selected facets; NULL is never selected."""
    missing = reduce(lambda a, b: a + b, [F.when(F.col(f).isNull(), BIT[f]).otherwise(0) for f in FACETS])
    chosen = df.withColumn("_mask", F.explode(F.array(*[F.lit(m) for m in masks]))).where(F.col("_mask").bitwiseAND(missing) == 0)
    picked = {f: F.when(F.col("_mask").bitwiseAND(BIT[f]) != 0, F.col(f)) for f in FACETS}
    return chosen.withColumn("selection", selection_of(picked)).drop("_mask")


def facet_index(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """Values and days of each facet on the lines of every selection that ``requests`` can come to.

    Columns: selection, facet (one that it does not select), value, and days
    (one number a month). A request can come to its own selections and to
    those that are left when some are reset.
    """
    asked = with_selections(requests.select(*FACETS).distinct()).select("selection").distinct()
    asked = stored(asked.withColumn("number", F.monotonically_increasing_id()), "asked-selections")
    months = wide.groupBy(*FACETS, F.expr(_MONTH.format("full_date")).alias("month")).agg(F.expr(f"bit_or({_DAY})").alias("days"))
    # Lines with the same values are one row from here on, so that the combinations are few.
    # All of a restaurant name lie together: what they add to an entry is merged before it is shuffled.
    profiles = months.repartition("restaurant_name").groupBy(*FACETS).agg(F.collect_list(F.struct("month", "days")).alias("months"))
    values = F.array(*[F.struct(F.lit(f).alias("facet"), F.when(F.col("selection")[f].isNull(), F.col(f)).alias("value")) for f in FACETS])
    free = (
        with_selections(profiles)
        .join(asked, "selection")
        .select("number", "months", F.inline(values))
        .where("value is not null")
    )
    merged = free.select("number", "facet", "value", F.inline("months")).groupBy("number", "facet", "value", "month")
    entries = (
        merged.agg(F.bit_or("days").alias("days"))
        .groupBy("number", "facet", "value")
        .agg(F.collect_list(F.expr("shiftleft(month, 32) | days")).alias("days"))
    )
    return entries.join(asked, "number").select("selection", "facet", "value", "days")


def _in_range(days: Column) -> Column:
    """Whether one of the days lies between ``date_from`` and ``date_to``."""
    first, last = F.expr(_MONTH.format("date_from")), F.expr(_MONTH.format("date_to"))
    since = F.expr(f"shiftleft({_ALL_DAYS}L, dayofmonth(date_from) - 1)")
    until = F.expr("shiftleft(1L, dayofmonth(date_to)) - 1")

    def hit(of_month: Column) -> Column:
        month = F.shiftright(of_month, 32)
        asked = F.when(month == first, since).otherwise(_ALL_DAYS).bitwiseAND(F.when(month == last, until).otherwise(_ALL_DAYS))
        return month.between(first, last) & (of_month.bitwiseAND(asked).bitwiseAND(_ALL_DAYS) != 0)

    return F.exists(days, hit)


def resolve_filters(requests: DataFrame, wide: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per request: the effective range and each facet's selection after resets."""
    index = facet_index(requests, wide) if index is None else index
    state = request_ranges(requests, wide).distinct()
    for f in FACETS:
        others = selection_of({g: F.col(g) for g in FACETS if g != f})
        entries = index.where(F.col("facet") == f).select(F.col("selection").alias("_others"), F.col("value").alias("_value"), "days")
        found = state.join(entries, (others == F.col("_others")) & (F.col(f) == F.col("_value")), "left")
        state = found.withColumn(f, F.when(_in_range(F.col("days")), F.col(f))).select(*state.columns)
    return state


def facet_options(requests: DataFrame, wide: DataFrame, resolved: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Per request and facet, the sorted options offered when that facet is checked.

    At that moment earlier facets hold their resolved selections and later
    ones their requested selections. Options are the distinct non-NULL values
    of the facet on lines in range that match those other selections.
    """
    index = facet_index(requests, wide) if index is None else index
    resolved = resolve_filters(requests, wide, index) if resolved is None else resolved
    asked = requests.select("request_id", *[F.col(f).alias(f"_asked_{f}") for f in FACETS])
    checks = []
    for i, f in enumerate(FACETS):
        others = {g: F.col(g) if j < i else F.col(f"_asked_{g}") for j, g in enumerate(FACETS) if j != i}
        checks.append(F.struct(F.lit(f).alias("facet"), selection_of(others).alias("selection")))
    checked = resolved.join(asked, "request_id").select("request_id", "date_from", "date_to", F.inline(F.array(*checks)))
    # Sorted once per selection, so that the options of a request come in order without being shuffled.
    # A selection that very many requests share is dealt over several tasks.
    values = F.array_sort(F.collect_list(F.struct("value", "days"))).alias("values")
    lists = index.groupBy("facet", "selection").agg(values).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    offered = checked.withColumn("part", F.pmod(F.hash("request_id"), F.lit(PARTS))).join(lists, ["facet", "selection", "part"])
    options = F.filter("values", lambda v: _in_range(v["days"]))["value"]
    return offered.select("request_id", "facet", F.posexplode(options).alias("position", "value")).select(
        "request_id", "facet", "value", (F.col("position") + 1).alias("position")
    )


def _pivot(cols: dict[str, Column]) -> tuple[Column, Column]:
    """The most selective selected facet of a request and its value."""
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for f in reversed(PIVOT_ORDER):
        name = F.when(cols[f].isNotNull(), F.lit(f)).otherwise(name)
        value = F.when(cols[f].isNotNull(), cols[f]).otherwise(value)
    return F.coalesce(name, F.lit("")), F.coalesce(value, F.lit(""))


def match_requests(resolved: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (request, line) pair where the line passes the request's selection.

    ``lines`` needs ``full_date`` and the five facets. Each line is offered
    once per pivot facet (plus once for requests selecting nothing), keyed by
    that facet's value and the line's month; each request looks up only its
    own pivot, so the join compares a request with lines that share its most
    selective selection and month.
    """
    sel = {f: F.col(f"_r_{f}") for f in FACETS}
    req = resolved.select(
        "request_id", F.col("date_from").alias("_from"), F.col("date_to").alias("_to"),
        *[F.col(f).alias(f"_r_{f}") for f in FACETS],
    )
    pname, pvalue = _pivot(sel)
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), _one_month())
    req = req.withColumn("_pname", pname).withColumn("_pvalue", pvalue).withColumn("_month", F.explode(months))

    offers = F.array(
        F.struct(F.lit("").alias("p"), F.lit("").alias("v")),
        *[F.struct(F.lit(f).alias("p"), F.col(f).alias("v")) for f in PIVOT_ORDER],
    )
    keyed = (
        lines.withColumn("_offer", F.explode(offers))
        .where(F.col("_offer.v").isNotNull())
        .withColumn("_lp", F.col("_offer.p"))
        .withColumn("_lv", F.col("_offer.v"))
        .withColumn("_lmonth", F.trunc("full_date", "month"))
        .drop("_offer")
    )
    cond = (
        (F.col("_pname") == F.col("_lp"))
        & (F.col("_pvalue") == F.col("_lv"))
        & (F.col("_month") == F.col("_lmonth"))
        & F.col("full_date").between(F.col("_from"), F.col("_to"))
        & _all([sel[f].isNull() | (sel[f] == F.col(f)) for f in FACETS])
    )
    out = req.join(keyed, cond)
    return out.select("request_id", *lines.columns)
