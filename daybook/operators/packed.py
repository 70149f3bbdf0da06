"""Packed series: one row for each series, its values as arrays in order of time.

One grouping of the stored points gives the row. The analysis grid and every
feature then come from its arrays by built-in functions: no window, no join and no
second read of the points. A series is bounded by its history, and so is its row.

A column that only a lambda uses may be moved into it and be worked out for every
element. ``let`` binds such a value first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.series import SERIES

INFINITE = float("inf")


def packed_series(points: DataFrame) -> DataFrame:
    """One row for each series: raw facts, ``raw`` (its readings but NaN: t, d, v), ``observed`` (days), and the grid's ``ds`` and ``y``.

    The grid holds every day from the first to the last observed one, filled forward, without infinite values.
    """
    v, t = F.col("metric_value"), F.col("metric_timestamp")
    reading = F.when(v.isNotNull() & ~F.isnan(v), F.struct(t.alias("t"), v.alias("v")))
    rows = points.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_and(F.isnan(v)).alias("all_nan"),
        F.bool_or(F.abs(v) == INFINITE).alias("has_inf"),
        F.sort_array(F.collect_list(reading)).alias("raw"),
    )
    rows = rows.withColumn("raw", F.transform("raw", lambda x: F.struct(F.to_date(x["t"]).alias("d"), x["v"].alias("v"))))
    last = F.filter("raw", lambda x, i: ~F.get("raw", i + 1)["d"].eqNullSafe(x["d"]))
    rows = rows.withColumn("daily", last)

    def filled(x: Column, i: Column) -> Column:
        until = F.coalesce(F.date_sub(F.get("daily", i + 1)["d"], 1), x["d"])
        return F.transform(F.sequence(x["d"], until), lambda d: F.struct(d.alias("ds"), x["v"].alias("y")))

    rows = rows.withColumn("grid", F.filter(F.flatten(F.transform("daily", filled)), lambda x: F.abs(x["y"]) != INFINITE))
    finite = F.filter("raw", lambda x: F.abs(x["v"]) != INFINITE)
    return rows.select(*SERIES, "rows", "all_nan", "has_inf", finite.alias("raw"), F.col("daily.d").alias("observed"), F.col("grid.ds").alias("ds"), F.col("grid.y").alias("y"))


def grid_rows(packed: DataFrame) -> DataFrame:
    """The grid of packed series as rows: job_idx, metric_id, ds, y."""
    return packed.select(*SERIES, F.explode(F.arrays_zip("ds", "y")).alias("p")).select(*SERIES, "p.ds", "p.y")


# --- Functions over an array of numbers --------------------------------------


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def let(value: Column, then) -> Column:
    """``then`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def dot(a: Column, b: Column) -> Column:
    return total(F.zip_with(a, b, lambda x, y: x * y))


def mean(values: Column) -> Column:
    """The average; exact where all values are equal, null where there are none."""
    return F.when(F.array_min(values) == F.array_max(values), F.array_min(values)).otherwise(F.try_divide(total(values), F.size(values)))


def power_sum(values: Column, exponent: int) -> Column:
    return total(F.transform(values, lambda x: F.pow(x, F.lit(exponent))))


def quantile(ordered: Column, q: float) -> Column:
    """A quantile of sorted values, by linear interpolation."""
    at = (F.size(ordered) - 1) * F.lit(q)
    low, high = F.get(ordered, F.floor(at).cast("int")), F.get(ordered, F.ceil(at).cast("int"))
    return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)


def centred(values: Column) -> Column:
    return let(mean(values), lambda m: F.transform(values, lambda x: x - m))


def correlation(values: Column, lag: int) -> Column:
    """Pearson correlation of a series with itself ``lag`` steps later; null where a side is constant or too short."""
    n = F.greatest(F.size(values) - lag, F.lit(0))
    sides = F.array(centred(F.slice(values, F.lit(1), n)), centred(F.slice(values, F.lit(lag + 1), n)))
    return let(sides, lambda c: F.try_divide(dot(c[0], c[1]), F.sqrt(dot(c[0], c[0]) * dot(c[1], c[1]))))


def positions(values: Column, test) -> Column:
    """The positions, from 0, at which an array passes a test of (value, position)."""
    return F.filter(F.transform(values, lambda x, i: F.when(test(x, i), i)), lambda i: i.isNotNull())


def entropy_bits(ordered: Column) -> Column:
    """Shannon entropy of the distribution of sorted values."""
    n = F.size(ordered)
    ends = positions(ordered, lambda x, i: ~F.get(ordered, i + 1).eqNullSafe(x))
    counts = let(ends, lambda e: F.transform(e, lambda end, k: end - F.coalesce(F.get(e, k - 1), F.lit(-1))))
    return total(F.transform(counts, lambda c: -(c / n) * F.log2(c / n))) + 0.0


def rolling_variance(values: Column, width: Column) -> Column:
    """Sample variance of every ``width`` neighbouring values."""

    def variance(start: Column) -> Column:
        # Differences from the first value are exactly 0 where all are equal.
        window = F.slice(values, start + 1, width)
        apart = F.transform(window, lambda x: x - F.get(values, start))
        return let(apart, lambda d: F.greatest((dot(d, d) - F.pow(total(d), F.lit(2)) / width) / (width - 1), F.lit(0.0)))

    return F.transform(F.sequence(F.lit(0), F.size(values) - width), variance)


def count(values: Column, test) -> Column:
    """How many positions of an array pass a test of (value, position from 0)."""
    return F.size(F.filter(values, test))


def max_drawup(values: Column) -> Column:
    """The largest rise from a value to a later one."""
    start = F.struct(F.lit(INFINITE).alias("low"), F.lit(0.0).alias("rise"))

    def step(a: Column, x: Column) -> Column:
        low = F.least(a["low"], x)
        return F.struct(low.alias("low"), F.greatest(a["rise"], x - low).alias("rise"))

    return F.when(F.size(values) > 0, F.aggregate(values, start, step)["rise"])
