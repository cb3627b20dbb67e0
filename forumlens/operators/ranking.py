"""Top-k previews with a 1-based position column.

``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
of k rows per partition (``TakeOrderedAndProject``), so no full sort of the
input happens; positions are numbered over those k rows only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = 20, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` with their rank 1..k.

    ``order`` should end with a key that makes the order total, so the cut is
    stable; rows still tied are interchangeable. With ``k=None`` the whole result
    comes back sorted and without positions, as numbering it would take one task.
    """
    if k is None:
        return df.orderBy(*order)
    if k < 1:
        raise ValueError("k must be positive")
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
