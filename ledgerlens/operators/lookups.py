"""Joins against small lookup tables and against skewed keys.

Rule and route tables are tiny, but they are still data: their size is counted before they are
broadcast, and a table over the limit takes an ordinary shuffle join instead. Large keyed
lookups (the unit master) split off the few key values that carry an outsized share of the
rows, join those through a broadcast of their bounded lookup rows, and shuffle only the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting runs the plan of ``small``, so this is for scanned or materialised tables; joins
    against computed frames are left to adaptive execution, which measures them at run time.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_join(
    big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup only when its size allows."""
    return big.join(checked_broadcast(small, max_rows), on, how)


def hot_key_values(df: DataFrame, keys: Sequence[str], min_share: float) -> list[tuple]:
    """Key values carrying at least ``min_share`` of the rows of ``df``.

    The counts are pre-aggregated in each task before the shuffle, so even a key holding a
    third of the rows costs one row per task. At most ``1 / min_share`` values can qualify,
    which bounds what reaches the driver.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(min_share * total))
    hot = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys).count()
        .where(F.col("count") >= threshold)
        .select(*keys)
        .collect()
    )
    return [tuple(r) for r in hot]


def skew_split_join(
    big: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str,
    hot_values: Sequence[tuple],
) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``keys``), sending hot key values through a broadcast.

    Rows of ``big`` with a hot key meet the (at most ``len(hot_values)``) matching lookup rows
    in a broadcast join, so no single shuffle partition receives them; all other rows take the
    normal shuffle join. The union is exactly ``big.join(lookup, keys, how)``.
    """
    keys = list(keys)
    if not hot_values:
        return big.join(lookup, keys, how)
    spark = big.sparkSession
    key_schema = big.select(*keys).schema
    hot = F.broadcast(spark.createDataFrame([list(v) for v in hot_values], key_schema))
    big_hot = big.join(hot, keys, "left_semi")
    big_cold = big.join(hot, keys, "left_anti")
    lookup_hot = F.broadcast(lookup.join(hot, keys, "left_semi"))
    return big_cold.join(lookup, keys, how).unionByName(big_hot.join(lookup_hot, keys, how))
