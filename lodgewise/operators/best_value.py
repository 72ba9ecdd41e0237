"""Listings that no competitor beats on price, rating, distance and capacity together.

Offers are compared in blocks of bounded size, so a group of competitors may
be larger than what one task can hold:

1. every block drops the offers beaten inside it, which leaves few;
2. what is left meets every block of its group once, and stays if none of
   them beats it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewise.functions.columns import match_key
from lodgewise.sources.store import shared_root

# Measures in which less is better, and those in which more is.
LESS = ["realSum", "dist"]
MORE = ["guest_satisfaction_overall", "person_capacity"]
MEASURES = LESS + MORE
# Offers compared with each other by one task.
BLOCK_ROWS = 20_000
_STEP = 128


def _beaten(offers: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which offers some rival beats; in both, less is better in every column."""
    out = np.zeros(len(offers), dtype=bool)
    for i in range(0, len(rivals), _STEP):
        open_ = np.flatnonzero(~out)
        mine, theirs = offers[open_], rivals[i:i + _STEP, None]
        out[open_] = ((theirs <= mine).all(axis=2) & (theirs < mine).any(axis=2)).any(axis=0)
    return out


def unbeaten(offers: np.ndarray) -> np.ndarray:
    """Which offers no other one beats."""
    # An offer can only be beaten by one that comes before it in this order.
    order = np.lexsort(offers.T[::-1])
    kept = np.zeros(0, dtype=np.int64)
    for i in range(0, len(order), _STEP):
        new = order[i:i + _STEP]
        new = new[~_beaten(offers[new], offers[kept])]
        kept = np.concatenate([kept, new[~_beaten(offers[new], offers[new])]])
    out = np.zeros(len(offers), dtype=bool)
    out[kept] = True
    return out


def _matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() * (1 if c in LESS else -1) for c in MEASURES])


def _in_blocks(offers: DataFrame, group: list[str], rows: int) -> DataFrame:
    """``offers`` with the number of ``blocks`` of their group and their own ``block``."""
    sizes = offers.groupBy(*group).agg(F.ceil(F.count("*") / F.lit(rows)).cast("int").alias("blocks"))
    return offers.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(*MEASURES), "blocks").cast("int"))


def _is_number(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def best_value_listings(listing_rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows that no row of the same file and room type beats, as they landed.

    One listing beats another if it is at least as good in all four measures and better in one.
    Equal offers stay or go together.  Rows without a room type or one of the measures take no part.
    """
    shared_root(listing_rows.sparkSession)
    group = ["src_file", "label"]
    rows = listing_rows.where("room_type is not null")
    for c in MEASURES:
        rows = rows.where(_is_number(c))
    rows = rows.withColumn("label", match_key("room_type"))
    offers = rows.select(*group, *MEASURES).distinct()
    columns = "src_file string, label string, " + ", ".join(f"{c} double" for c in MEASURES)

    def best_of_block(table: pa.Table) -> pa.Table:
        return table.select([*group, *MEASURES]).filter(pa.array(unbeaten(_matrix(table))))

    left = _in_blocks(offers, group, block_rows).groupBy(*group, "block").applyInArrow(best_of_block, columns).checkpoint()

    def stay(table: pa.Table) -> pa.Table:
        rival = table["rival"].to_numpy()
        offers, matrix = table.filter(pa.array(~rival)), _matrix(table)
        return offers.select([*group, *MEASURES, "blocks"]).filter(pa.array(~_beaten(matrix[~rival], matrix[rival])))

    left = _in_blocks(left, group, block_rows)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = left.withColumn("other", every).withColumn("rival", F.lit(False)).unionByName(
        left.withColumnRenamed("block", "other").withColumn("block", every).withColumn("rival", F.lit(True)))
    best = meetings.groupBy(*group, "block", "other").applyInArrow(stay, f"{columns}, blocks int").groupBy(
        *group, *MEASURES).agg(F.count("*").alias("times"), F.first("blocks").alias("blocks")).where("times = blocks")
    return rows.join(best, [*group, *MEASURES], "left_semi").select(
        "src_file", "row_index", "room_type", "realSum", "guest_satisfaction_overall", "dist", "person_capacity", "lat", "lng")
