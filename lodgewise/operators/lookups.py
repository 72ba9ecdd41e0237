"""Broadcasting lookup tables behind a checked size bound.

Country metrics, proxy values and the gazetteer are lookups whose size does
not grow with the listings.  Catalyst cannot always see that (the estimate
for a join of two small files is the product of their sizes), so lookups are
counted first and broadcast when they are within the bound; a lookup above
it joins by the usual shuffle instead, so nothing unbounded is ever copied
to every task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) copied to every task.
LOOKUP_ROW_LIMIT = 1_000_000


def broadcast_if_bounded(lookup: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """The lookup with a broadcast hint when it has at most ``max_rows`` rows.

    A lookup within the bound is persisted first, so the counting job also
    fills the cache and the join does not compute the lookup again (a lookup
    is often an aggregate of a large input).  A lost cached block is
    recomputed from its lineage.  One above the bound is released and left
    to a shuffle join.
    """
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    if lookup.count() <= max_rows:
        return F.broadcast(lookup)
    lookup.unpersist()
    return lookup
