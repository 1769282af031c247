"""Joins to lists whose size is only known once they are made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilescope.session import ensure_checkpoint_dir

#: Rows of up to some sixty bytes that may go to every task.
BROADCAST_ROWS = 500_000


def measured(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` written and counted: up to ``limit`` they are marked for a
    broadcast, so the other side of a join need not be shuffled; beyond, not."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= limit else rows
