"""Ordered scans within a key that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(user).orderBy(time)`` sends every row of a user
to one task; a crawler holding a tenth of all lines would then be sorted by
a single task.  :func:`ordered_scan` splits each key's rows into buckets of
a monotone bucket expression (such as the time in 5-minute steps), numbers
and lags rows inside each (key, bucket) with a window, and stitches the
buckets together through a per-bucket summary: the count of rows before
the bucket, the last row of the previous bucket and running totals.  The
summary has one row per non-empty (key, bucket), so its own window over the
buckets of a key is small, and the join back is on (key, bucket), which is
spread evenly even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket of rows whose ordering value is NULL: lower than any real bucket,
# since NULL sorts first.
NULL_BUCKET = -(1 << 62)


def value_bucket(value: Column, width: int) -> Column:
    """Bucket ``floor(value / width)``, with NULL values in the lowest bucket."""
    return F.coalesce(F.floor(value / F.lit(width)).cast("long"), F.lit(NULL_BUCKET).cast("long"))


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket of ``seconds``-long UTC intervals of an instant, NULL times lowest."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return value_bucket(F.unix_seconds(col), seconds)


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Per key, in ``order`` (ascending, NULL first): previous-row values, running sums and positions.

    ``bucket`` must not decrease along ``order`` within a key; it is an
    expression, or the name of an existing column (which is kept, so a
    second scan over the output reuses its partitioning).  Adds
    ``prev_<c>`` for each ``carry`` column (NULL on a key's first row),
    ``run_<c>`` with the inclusive running sum of each ``running`` column,
    and, when ``position`` is given, the 1-based place of the row under that
    name.  Rows tied on every ``order`` column come in the window's order,
    so previous values of tied rows are consistent within one scan; a second
    scan over the output sees the same order only if the ties are identical
    rows or broken by an extra order column.
    """
    keys = list(keys)
    if isinstance(bucket, str):
        b, data = bucket, rows
    else:
        b = "_scan_bucket"
        data = rows.withColumn(b, bucket)
    sort = [F.col(c).asc_nulls_first() for c in order]
    inside = Window.partitionBy(*keys, b).orderBy(*sort)
    cumulative = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_scan_rn", F.row_number().over(inside))
    for c in carry:
        data = data.withColumn(f"_scan_lag_{c}", F.lag(c).over(inside))
    for c in running:
        data = data.withColumn(f"_scan_run_{c}", F.sum(c).over(cumulative))

    # Summarise each (key, bucket) from the window's own output: its row
    # count is the largest row number, its last row and totals are taken at
    # that row.  Every summary column depends on the window, so the summary
    # is computed from the rows already shuffled for it, and the last row is
    # exactly the one the window ordered last among ties.
    last = F.col("_scan_rn")
    summary = data.groupBy(*keys, b).agg(
        F.max(last).alias("_scan_n"),
        F.max_by(F.struct(*[F.col(c).alias(f"c_{c}") for c in carry] or [F.lit(0).alias("c_")]), last).alias("_scan_last"),
        *[F.max_by(f"_scan_run_{c}", last).alias(f"_scan_tot_{c}") for c in running],
    )
    across = Window.partitionBy(*keys).orderBy(b)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, b,
        F.coalesce(F.sum("_scan_n").over(before), F.lit(0)).alias("_scan_offset"),
        F.lag("_scan_last").over(across).alias("_scan_prev"),
        *[F.coalesce(F.sum(f"_scan_tot_{c}").over(before), F.lit(0)).alias(f"_scan_off_{c}") for c in running],
    )
    joined = data.join(summary, on=[*keys, b], how="inner")
    first_in_bucket = F.col("_scan_rn") == 1
    out = joined
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(first_in_bucket, F.col(f"_scan_prev.c_{c}")).otherwise(F.col(f"_scan_lag_{c}")),
        )
    for c in running:
        out = out.withColumn(f"run_{c}", F.col(f"_scan_off_{c}") + F.col(f"_scan_run_{c}"))
    if position:
        out = out.withColumn(position, (F.col("_scan_offset") + F.col("_scan_rn")).cast("long"))
    scratch = [c for c in out.columns if c.startswith("_scan_")]
    return out.drop(*scratch)
