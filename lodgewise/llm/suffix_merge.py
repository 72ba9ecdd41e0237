"""Equal windows of many strings, by merging the suffix orders of shards.

Each shard of the strings is sorted by itself.  The orders are then merged as
Burrows-Wheeler transforms: starting from an interleave that compares nothing,
each round deals the entries out by the symbol that stands before them, which
compares one more symbol of every suffix and never sorts suffixes again.  Where
neighbours in the merged order still agree after a round, their common prefix
is at least that long.  A symbol is a block of 20 bytes, so five rounds compare
100 bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from lodgewise.llm.text_arrays import gram_hashes, prefix_hashes

BLOCK = 20


def _dealt(symbols: np.ndarray) -> np.ndarray:
    """Places ordered by symbol, those with equal symbols in the order they had."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    for bits in (16, 32):
        if symbols.max() >> bits:
            order = order[np.argsort((symbols >> bits).astype(np.uint16)[order], kind="stable")]
    return order


def _new(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Numbers entries so that the number rises wherever either value changes."""
    return np.cumsum(np.append(False, (one[1:] != one[:-1]) | (other[1:] != other[:-1])))


def _suffix_order(symbols: np.ndarray, size: int) -> np.ndarray:
    """Places ordered by the symbols of their next ``size`` bytes, within one shard."""
    rank, reach, order = symbols, BLOCK, None
    while reach < size:
        step = min(reach, size - reach)
        later = np.roll(rank, -step)
        order = _dealt(later)
        order = order[_dealt(rank[order])]
        ranks = _new(rank[order], later[order])
        rank = np.empty_like(ranks)
        rank[order] = ranks
        reach += step
    return _dealt(rank) if order is None else order


def equal_windows(shards: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all shards laid end to end, ordered by their next ``size`` bytes, and the class of each.

    Two places are in one class exactly if their next ``size`` bytes are
    equal, where each shard's end runs on into its start.  ``size`` is a
    multiple of ``BLOCK``; no shard is empty.
    """
    blocks = [gram_hashes(prefix_hashes(np.resize(shard, len(shard) + BLOCK)), BLOCK)[:len(shard)] for shard in shards]
    symbols, _ = pd.factorize(np.concatenate(blocks))
    orders, before, first = [], [], 0
    for block in blocks:
        own = symbols[first:first + len(block)]
        order = _suffix_order(own, size)
        orders.append(order + first)
        before.append(own[(order - BLOCK) % len(block)])
        first += len(block)
    shard = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(block) for block in blocks])
    group = np.zeros(len(shard), dtype=np.int64)
    preceding = np.empty(len(shard), dtype=np.int64)
    for _ in range(size // BLOCK):
        for i, symbol in enumerate(before):
            preceding[shard == i] = symbol
        dealt = _dealt(preceding)
        shard, group = shard[dealt], _new(group[dealt], preceding[dealt])
    places = np.empty(len(shard), dtype=np.int64)
    for i, order in enumerate(orders):
        places[shard == i] = order
    return places, group
