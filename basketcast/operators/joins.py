"""Join helpers with an explicit size check before broadcasting.

A broadcast hint ships the whole small side to every executor, so it is only
safe when that side's size is known to be bounded.  ``bounded_broadcast`` runs
a bounded count (it never reads more than ``max_rows + 1`` rows of the side)
and hints a broadcast only under the bound; above it the join is left to the
planner and AQE, which shuffle both sides on the join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to two million 8-byte keys (about 50 MB as a hashed relation) are broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def semi_join_small(big: DataFrame, small: DataFrame, on, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``big`` with a match in ``small``; ``small`` is broadcast if bounded."""
    return big.join(bounded_broadcast(small, max_rows), on, "left_semi")
