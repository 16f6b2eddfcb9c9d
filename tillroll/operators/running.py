"""Totals over all earlier rows of a key, however many rows share it.

A window over a key puts all of its rows into one task. Here the rows are cut
into ranges by their order first. Windows run within each range of a key, and
one summary row per range carries the totals on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import partition_count
from tillroll.session import stored

_RANGE = "_range"
_TOTALS = {"sum": F.sum, "min": F.min, "max": F.max}


def _both(how: str, one: Column, other: Column) -> Column:
    if how == "sum":
        return F.coalesce(one + other, one, other)
    return F.least(one, other) if how == "min" else F.greatest(one, other)


def cut_ranges(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Store rows under ``path`` in ranges by ``order``, which starts with the key that totals are kept for."""
    ranged = rows.repartitionByRange(partition_count(rows), *order)
    return stored(ranged.withColumn(_RANGE, F.spark_partition_id()), path)


def totals_before(ranged: DataFrame, key: Sequence[str], order: Sequence[str],
                  totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add to each row the totals over all rows of its key that come before it.

    ``totals`` names each new column with its kind (``sum``, ``min`` or
    ``max``) and what it adds up; nulls don't count, and without an earlier
    value the total is null. ``ranged`` comes from ``cut_ranges``. ``key`` may
    be empty for totals over all rows; key columns must not be null.
    """
    group = [*key, _RANGE]
    in_range = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    summaries = ranged.groupBy(*group).agg(*[_TOTALS[how](column).alias(name) for name, (how, column) in totals.items()])
    carried = summaries.select(*group, *[_TOTALS[how](name).over(ranges).alias(f"_carried_{name}")
                                         for name, (how, _) in totals.items()])
    here = ranged.withColumns({name: _TOTALS[how](column).over(in_range) for name, (how, column) in totals.items()})
    return here.join(carried, group).withColumns({
        name: _both(how, F.col(name), F.col(f"_carried_{name}")) for name, (how, _) in totals.items()
    }).drop(*[f"_carried_{name}" for name in totals])
