"""Per-request measures by group, for the dashboard reports.

A report needs, for each filter request r and group g, the sums of the line
measures and the number of distinct orders over the lines that pass r.
Two implementations give identical results:

* :class:`PairMeasures` aggregates explicit (request, line) pairs: simple,
  and the brute-force check in tests, but its work grows with the matched pairs.
* :class:`CellMeasures` never forms the pairs. All lines of a group share the
  facets it names, so only selections of the other facets tell them apart.
  Lines are summed per day, group and list of such selections that they
  pass, and only these few rows are dealt out to each selection, as
  *day cells*. Orders are counted the same way, by the selections that any of
  their lines of that day and group passes, so that an order is never
  repeated per selection. Running totals along the calendar turn any date range into two
  lookups (total at the last day minus total before the first), done with
  an as-of window over the cells and the requests' probes, so the work per
  request grows with its groups, not with its days or lines. Sums are
  exact. Distinct orders are exact too: an order is counted once per day it
  appears in, so orders whose lines fall on several days of one request are
  found (they are rare) and the excess is subtracted.

For groups that contain the date, each group lies in one day, so a
request's top k can only come from the top k of the stretches of days that
make up its range: :meth:`top_by_day` keeps k cells per selection and
stretch, of 1, 8, 64 and 512 days, before joining.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.dashboard import FACETS
from ordermart.operators.filters import BIT, selection_of, with_selections
from ordermart.session import stored

SUMS = ("net_amount", "gross_amount", "discount_amount", "qty")

# Lengths in days of the stretches whose top groups are kept; each is a multiple of the one before.
STRETCHES = (1, 8, 64, 512)


def with_weekday(df: DataFrame) -> DataFrame:
    """Add the weekday name and number (Monday = 1) of ``full_date``."""
    return df.withColumn("day_of_week", F.date_format("full_date", "EEEE")).withColumn(
        "weekday_number", ((F.dayofweek("full_date") + 5) % 7 + 1).cast("int")
    )


def _sum_aggs(sums: Sequence[str] = SUMS) -> list[Column]:
    return [F.sum(c).alias(c) for c in sums]


def _stretches(first: Column, end: Column, days: int, longer: int | None) -> Column:
    """Numbers of the stretches of ``days`` days from ``first`` until before ``end`` that lie in no stretch of ``longer`` days there."""

    def inside(length: int) -> tuple[Column, Column]:
        return F.ceil(first / length), F.floor(end / length)

    since, until = inside(days)
    every = F.when(since < until, F.sequence(since, until - 1))
    if longer is None:
        return every
    covered, uncovered = inside(longer)
    times = longer // days
    return F.filter(every, lambda i: (i < covered * times) | (i >= uncovered * times) | (covered >= uncovered))


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


class PairMeasures:
    """Measures from explicit (request, line) pairs ``x``."""

    def __init__(self, x: DataFrame):
        self.x = with_weekday(x)

    def grouped(self, keys: list[str], orders: bool = True, sums: Sequence[str] = SUMS) -> DataFrame:
        return self.x.groupBy("request_id", *keys).agg(*_sum_aggs(sums), F.count_distinct("order_id").alias("orders"))

    def top_by_day(self, keys: list[str], n: int, order: list[Column], sums: Sequence[str] = SUMS) -> DataFrame:
        return self.grouped(keys, sums=sums)


class CellMeasures:
    """Measures from day cells keyed by selection and group, read through running totals."""

    def __init__(self, lines: DataFrame, resolved: DataFrame):
        selection = selection_of({f: F.col(f) for f in FACETS}).alias("selection")
        self.requests = resolved.select("request_id", "date_from", "date_to", selection)
        self.selections = stored(self.requests.select("selection").distinct(), "selections")
        mask = reduce(lambda a, b: a + b, [F.when(F.col("selection")[f].isNotNull(), BIT[f]).otherwise(0) for f in FACETS])
        # At most 2^5 masks: a bounded list of small integers.
        self.masks = sorted(r.mask for r in self.selections.select(mask.alias("mask")).distinct().collect()) or [0]
        self.rows = with_weekday(lines)
        self.lines = self._keyed(self.rows)
        self.days = self.requests.withColumn("day", F.explode(F.sequence("date_from", "date_to")))
        several = self.rows.groupBy("order_id").agg(F.min("full_date").alias("_first"), F.max("full_date").alias("_last"))
        several = stored(several.where("order_id is not null and _first < _last").select("order_id"), "several-days")
        self.multi_lines = self._keyed(stored(self.rows.join(several, "order_id", "left_semi"), "orders-of-several-days"))
        self._sum_types = {c: lines.schema[c].dataType.simpleString() for c in SUMS}

    def _keyed(self, lines: DataFrame) -> DataFrame:
        """Each line once per requested selection that it passes."""
        return with_selections(lines, self.masks).join(self.selections, "selection", "left_semi")

    def _open_selections(self, keys: list[str]) -> DataFrame:
        """The requested selections without the facets that ``keys`` fix, numbered."""
        left = selection_of({f: F.col("selection")[f] for f in FACETS if f not in keys})
        numbered = self.selections.select(left.alias("selection")).distinct().withColumn("number", F.monotonically_increasing_id())
        return stored(numbered, "open-selections")

    def _passed(self, open_selections: DataFrame, free: list[str]) -> DataFrame:
        """Per combination of the ``free`` facets on the lines, the numbers of the selections that it passes.

        Those that select a restaurant name are listed apart, as ``narrow``:
        the many restaurants then leave few different lists in ``broad``.
        """
        combos = self.rows.select(*free).distinct().select(*[F.col(f) if f in free else F.lit(None).cast("string").alias(f) for f in FACETS])
        narrow = F.col("selection.restaurant_name").isNotNull()
        keyed = with_selections(combos, self._masks_of(free)).join(open_selections, "selection")
        lists = [F.array_sort(F.collect_list(F.when(c, F.col("number")))).alias(n) for n, c in (("broad", ~narrow), ("narrow", narrow))]
        return stored(keyed.groupBy(*[F.col(f).alias(f"_p_{f}") for f in free]).agg(*lists), "passed-selections")

    def _masks_of(self, facets: list[str]) -> list[int]:
        return sorted({m & sum(BIT[f] for f in facets) for m in self.masks})

    def _selecting(self, groups: DataFrame, keys: list[str], open_selections: DataFrame, any_restaurant: Column | None = None) -> DataFrame:
        """``groups`` once per requested ``selection`` that they pass: that of their number, with or without each facet of ``keys``.

        Where ``any_restaurant`` is false, only selections with the group's restaurant name count.
        """
        left = open_selections.select("number", F.col("selection").alias("_open"))
        fixed = [f for f in FACETS if f in keys]
        free = {f: F.col("_open")[f] for f in FACETS if f not in keys}
        full = []
        for m in self._masks_of(fixed):
            chosen = [f for f in fixed if m & BIT[f]]
            # A facet without a value is never selected.
            passes = _all([F.col(f).isNotNull() for f in chosen])
            if any_restaurant is not None and "restaurant_name" not in chosen:
                passes = passes & any_restaurant
            full.append(F.when(passes, selection_of(free | {f: F.col(f) for f in chosen})))
        each = groups.join(left, "number").withColumn("selection", F.explode(F.array(*full))).drop("_open")
        return each.where("selection is not null").join(self.selections, "selection", "left_semi")

    def _excess(self, keys: list[str]) -> DataFrame:
        """Orders counted on more than one day of a request: the extra counts per group."""
        j = self.multi_lines.join(self.requests, "selection").where(F.col("full_date").between(F.col("date_from"), F.col("date_to")))
        per_order = j.groupBy("request_id", *keys, "order_id").agg(F.count_distinct("full_date").alias("_days"))
        return per_order.groupBy("request_id", *keys).agg(F.sum(F.col("_days") - 1).alias("_excess"))

    def _cells(self, keys: list[str], open_selections: DataFrame, orders: bool = True, sums: Sequence[str] = SUMS) -> DataFrame:
        """Per number of an open selection, group and day: the sums, how many values each has, the lines and the distinct orders."""
        group = list(dict.fromkeys([*keys, "full_date"]))
        free = [f for f in FACETS if f not in keys]
        listed = self.rows.join(self._passed(open_selections, free), _all([F.col(f).eqNullSafe(F.col(f"_p_{f}")) for f in free]))
        counts = [*[f"_n_{c}" for c in sums], "_lines"]
        totals = [*sums, *counts, "orders"]
        either = F.explode(F.array("broad", "narrow")).alias("passed")
        # Summed before the lists are read out, so that each selection gets few rows.
        parts = listed.select(*group, *sums, either).where("size(passed) > 0").groupBy("passed", *group).agg(
            *_sum_aggs(sums), *[F.count(c).alias(f"_n_{c}") for c in sums], F.count(F.lit(1)).alias("_lines"),
            F.lit(0).cast("bigint").alias("orders"),
        )
        if orders:
            union = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("broad", "narrow")]
            each = listed.where("order_id is not null").groupBy("order_id", *group).agg(*union)
            counted = each.select(*group, either).where("size(passed) > 0").groupBy("passed", *group).agg(F.count(F.lit(1)).alias("orders"))
            parts = parts.unionByName(counted, allowMissingColumns=True)
        dealt = parts.withColumn("number", F.explode("passed"))
        return dealt.groupBy("number", *group).agg(*[F.sum(c).alias(c) for c in totals])

    def grouped(self, keys: list[str], orders: bool = True, sums: Sequence[str] = SUMS) -> DataFrame:
        """Per request and group: the summed measures named in ``sums`` and distinct orders (0 when ``orders`` is off).

        Day cells are accumulated along the calendar per selection and group;
        a request's value is the running total at its last day minus the one
        before its first day, read with an as-of lookup: the request's two
        probes are sorted into the cells' series and take the latest total at
        or before them. Orders on several days of the range are counted once
        per day by the running totals; that excess is subtracted.
        """
        if "full_date" not in keys:
            return self.grouped_keys(keys, orders, sums)
        # Such a group lies within one day, so a request takes the groups of its days as they are.
        left = self._open_selections(keys)
        cells = self._selecting(self._cells(keys, left, orders, sums), keys, left)
        return self._of_days(cells, keys, sums).select(
            "request_id", *keys, *[F.col(c).cast(self._sum_types[c]).alias(c) for c in sums], "orders"
        )

    def _of_days(self, cells: DataFrame, keys: list[str], sums: Sequence[str] = SUMS) -> DataFrame:
        """Cells keyed by selection and day, for every request with that selection whose range holds the day."""
        d = self.days
        held = (d["selection"] == cells["selection"]) & (d["day"] == cells["full_date"])
        return d.join(cells, held).select("request_id", *[cells[k].alias(k) for k in keys], *sums, "orders")

    def grouped_keys(self, keys: list[str], orders: bool, sums: Sequence[str]) -> DataFrame:
        group = ["number", *keys]
        left = self._open_selections(keys)
        cells = stored(self._cells(keys, left, orders, sums), "day-cells")
        totals = [*sums, *[f"_n_{c}" for c in sums], "_lines", "orders"]
        running = Window.partitionBy(*group).orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
        series = cells.select(
            *group, "full_date", F.lit(0).alias("_probe"), F.lit(None).cast("bigint").alias("request_id"),
            F.lit(None).cast("string").alias("_end"),
            *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).alias(c) for c in totals],
        )
        pairs = self.requests.join(self._selecting(cells.select(*group).distinct(), keys, left), "selection").select(
            "request_id", "date_from", "date_to", *group
        )
        probes = pairs.select(
            *group, "request_id", F.explode(F.array(
                F.struct(F.col("date_to").alias("d"), F.lit("hi").alias("e")),
                F.struct(F.date_sub("date_from", 1).alias("d"), F.lit("lo").alias("e")),
            )).alias("_p"),
        ).select(
            *group, F.col("_p.d").alias("full_date"), F.lit(1).alias("_probe"), "request_id", F.col("_p.e").alias("_end"),
            *[F.lit(None).cast(series.schema[c].dataType).alias(c) for c in totals],
        )
        asof = Window.partitionBy(*group).orderBy("full_date", "_probe").rowsBetween(Window.unboundedPreceding, 0)
        looked = series.unionByName(probes, allowMissingColumns=False).select(
            *group, "_probe", "request_id", "_end",
            *[F.coalesce(F.last(c, ignorenulls=True).over(asof), F.lit(0)).alias(c) for c in totals],
        ).where(F.col("_probe") == 1)
        hi = F.col("_end") == "hi"
        agg = looked.groupBy("request_id", *group).agg(
            *[F.sum(F.when(hi, F.col(c)).otherwise(-F.col(c))).alias(c) for c in totals]
        ).where(F.col("_lines") > 0)
        measured = agg.select(
            "request_id", *keys,
            *[F.when(F.col(f"_n_{c}") > 0, F.col(c)).alias(c) for c in sums],
            F.col("orders").alias("_cell_orders"),
        )
        measured = measured.select(
            "request_id", *keys, *[F.col(c).cast(self._sum_types[c]).alias(c) for c in sums], "_cell_orders"
        )
        if not orders:
            return measured.select("request_id", *keys, *sums, F.col("_cell_orders").cast("bigint").alias("orders"))
        excess = self._excess(keys)
        ecols = ["request_id", *keys]
        econd = _all([measured[c].eqNullSafe(excess[c]) for c in ecols])
        return measured.join(excess, econd, "left").select(
            *[measured[c] for c in ecols], *sums,
            (measured["_cell_orders"] - F.coalesce(excess["_excess"], F.lit(0))).cast("bigint").alias("orders"),
        )

    def top_by_day(self, keys: list[str], n: int, order: list[Column], sums: Sequence[str] = SUMS) -> DataFrame:
        """Groups containing ``full_date``: only the top ``n`` of a selection's stretches of days can reach a request's top ``n``."""
        left = self._open_selections(keys)
        cells = self._cells(keys, left, sums=sums).where(_all([F.col(k).isNotNull() for k in keys]))
        # Of restaurants that differ in nothing else selectable, all but the top cells of a day matter only to selections of their name.
        alike = [c for c in ("number", "full_date", *FACETS) if c != "restaurant_name" and c in ("number", *keys)]
        ranked = cells.withColumn("_r", F.row_number().over(Window.partitionBy(*alike).orderBy(*order)))
        best = self._selecting(ranked, keys, left, F.col("_r") <= n).select(
            "selection", F.unix_date("full_date").cast("bigint").alias("_stretch"), *keys, *sums, "orders"
        )
        first, end = F.unix_date("date_from").cast("bigint"), F.unix_date("date_to").cast("bigint") + 1
        found = []
        for level, days in enumerate(STRETCHES):
            if level:
                best = best.withColumn("_stretch", F.floor(F.col("_stretch") / (days // STRETCHES[level - 1])))
            w = Window.partitionBy("selection", "_stretch").orderBy(*order)
            best = stored(best.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r"), "top-cells")
            longer = STRETCHES[level + 1] if level + 1 < len(STRETCHES) else None
            asked = self.requests.select("request_id", "selection", F.explode(_stretches(first, end, days, longer)).alias("_stretch"))
            found.append(asked.join(best, ["selection", "_stretch"]).select("request_id", *keys, *sums, "orders"))
        return reduce(DataFrame.unionByName, found)
