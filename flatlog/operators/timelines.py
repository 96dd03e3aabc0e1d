"""Joining and ordering rows by time.

All of these split a key's rows by calendar day or period before sorting or
joining them, so a client with a large part of all messages is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def last_before(rows: DataFrame, keys: list[str], at: str, value: str, name: str = "before") -> DataFrame:
    """``rows`` with the latest non-null ``value`` of the earlier rows with equal ``keys`` as column ``name``.

    Of rows at the same instant those with a value count as earlier than those
    without.  At most one row per key and instant may have a value.  Rows
    without an instant get null.

    Each day is sorted on its own; it starts with the last value of the days
    before it, found on one row per key and day.  ``rows`` is read twice.
    """
    rows = rows.withColumn("_day", F.floor(F.unix_micros(at) / F.lit(DAY)))
    days = rows.groupBy(*keys, "_day").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias(value))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(*keys, "_day", F.last(value, ignorenulls=True).over(earlier).alias(value), F.lit(True).alias("_opening")).filter(F.col(value).isNotNull())
    united = rows.withColumn("_opening", F.lit(False)).unionByName(opening, allowMissingColumns=True)
    order = Window.partitionBy(*keys, "_day").orderBy(F.desc("_opening"), F.asc_nulls_first(at), F.col(value).isNull())
    found = united.withColumn(name, F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    return found.filter(~F.col("_opening")).drop("_day", "_opening")


def change_periods(rows: DataFrame, keys: list[str], at: str, values: list[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Periods without gaps or overlaps in which the ``values`` of a key stay the same.

    ``rows`` has one observation per key and instant.  Nulls equal each other,
    and a return to earlier values starts a new period.  ``end`` is exclusive,
    null for a key's last period.
    """
    observed = last_before(rows.select(*keys, at, F.struct(*values).alias("_now")), keys, at, "_now", "_before")
    changed = F.lit(False)
    for v in values:
        changed |= ~F.col(f"_now.{v}").eqNullSafe(F.col(f"_before.{v}"))
    starts = observed.filter(F.col("_before").isNull() | changed)
    following = F.lead(at).over(Window.partitionBy(*keys).orderBy(at))
    return starts.select(*keys, F.col(at).alias(start), following.alias(end), *[F.col(f"_now.{v}").alias(v) for v in values])


def join_within_days(left: DataFrame, right: DataFrame, keys: list[str], left_date: str, right_date: str, days: int) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose dates lie at most ``days`` apart.

    Dates are put into periods of ``days`` + 1 days.  A left row meets only the
    two or three periods that its range touches, a right row stands in one, so
    each pair is found once and no row meets all dates of its key.
    """
    def period(offset: int, date: str):
        return F.floor((F.unix_date(date) + offset) / F.lit(days + 1))

    spread = left.withColumn("_period", F.explode(F.sequence(period(-days, left_date), period(days, left_date))))
    placed = right.withColumn("_period", period(0, right_date))
    near = F.abs(F.datediff(left_date, right_date)) <= days
    return spread.join(placed, [*keys, "_period"]).filter(near).drop("_period")
