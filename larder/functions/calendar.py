"""Calendar weeks: Monday to Sunday, labelled by their Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_ending_sunday(c) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding the date.

    ``dayofweek`` numbers Sunday 1 to Saturday 7, so a Sunday moves 0 days
    and a Monday 6. (``next_day(d, 'SUN')`` would move a Sunday a week ahead.)
    """
    d = (F.col(c) if isinstance(c, str) else c).cast("date")
    return F.date_add(d, (F.lit(8) - F.dayofweek(d)) % 7)


def week_calendar(weeks_df, column: str = "week_end"):
    """Every week from the first to the last week of ``weeks_df``, one row each.

    Built from the one-row minimum and maximum of the week column, so its size
    is the span of the data in weeks.
    """
    bounds = weeks_df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 7 DAYS"))).alias(column))
