"""Broadcasting behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows a side may have and still be broadcast to every task.
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows``.

    Word lists and one-row tables pass the check; anything larger is left to
    the planner, which shuffles both sides (and adaptive execution may still
    broadcast it from runtime statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
