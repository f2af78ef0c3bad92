"""Joins of a large table to a lookup table, and materialising shared inputs.

A lookup (a dimension or a consolidated reference table) is broadcast only
after its row count has been checked against a bound; beyond the bound the
join is left to a shuffle join, where adaptive execution splits skewed
partitions.  Broadcasting a checked lookup spares the large side a shuffle
and makes hot keys on that side harmless.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.session import configured_checkpoint_dir

log = logging.getLogger(__name__)

# Upper bound on rows of a lookup that may be broadcast.  Lookups here are a
# handful of narrow columns, so two million rows stay well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut lineage.

    Use for small intermediate results read by several joins or counted
    before a join; a lost executor re-reads the checkpoint instead of
    recomputing the whole input.  Without a configured checkpoint folder the
    frame is returned as is: results are the same, only computed again by
    each consumer.
    """
    if configured_checkpoint_dir(df.sparkSession) is None:
        log.warning("spark.checkpoint.dir is not set; computing shared input without a checkpoint")
        return df
    return df.checkpoint(eager=True)


def broadcast_if_small(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    Counting is an action: pass a materialised or cheap-to-scan lookup.
    """
    n = lookup.count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on equal keys, broadcasting a checked lookup."""
    return df.join(broadcast_if_small(lookup, max_broadcast_rows), on=on, how=how)
