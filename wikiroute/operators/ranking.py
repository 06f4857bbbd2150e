"""The first rows of every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(rows: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    ``order`` must be a total order within the group (end it with unique
    columns) so ranks are repeatable.  Spark keeps only the first ``k`` rows
    of a group in each task before it shuffles, so a large group is small
    by the time it meets in one task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
