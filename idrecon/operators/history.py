"""Who owned each login, and when, from the account masters of successive reviews."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ownership_history(masters: dict[dt.date, DataFrame]) -> DataFrame:
    """One row (sam, name, valid_from, valid_to) for each owner of a login and each unbroken run of masters that agree.

    ``masters`` holds any number of masters by date. An owner counts from the date of the run's first master up to the
    date of the first master that no longer names them; ``valid_to`` is null while the last master still does. Rows
    without a login or a name tell nothing about ownership and are left out; a login may have several owners at a time.
    """
    dates = sorted(masters)
    held = reduce(DataFrame.unionByName, [
        masters[date].select("sam", "name", F.lit(place).alias("place")) for place, date in enumerate(dates)])
    held = held.where(F.col("sam").isNotNull() & F.col("name").isNotNull()).distinct()
    # Places less their rank stay the same as long as no master is skipped.
    run = F.col("place") - F.row_number().over(Window.partitionBy("sam", "name").orderBy("place"))
    days = F.array(*[F.lit(date) for date in dates])
    return held.withColumn("run", run).groupBy("sam", "name", "run").agg(
        F.get(days, F.min("place")).alias("valid_from"), F.get(days, F.max("place") + 1).alias("valid_to")).drop("run")


def owners_on(history: DataFrame, date: dt.date) -> DataFrame:
    """The (sam, name) pairs that held on ``date``."""
    held = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return history.where(held).select("sam", "name")
