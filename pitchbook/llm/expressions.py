"""Column expressions over arrays that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def run_hashes(words: Column, run: int) -> Column:
    """A hash of each run of ``run`` neighbours in the array ``words``, in order; none if it has fewer.

    A run's hash is made from those of two shorter runs that cover it, so the
    work for each run grows with the logarithm of its length.
    """
    lengths = [run]
    while lengths[0] > 1:
        lengths.insert(0, -(-lengths[0] // 2))

    def longer(hashes: Column, level: int) -> Column:
        if level == len(lengths):
            # The last places have no full run behind them.
            return F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (run - 1), F.lit(0)))
        gap = lengths[level] - lengths[level - 1]
        paired = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + gap)))
        return bound(paired, lambda p: longer(p, level + 1))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: longer(h, 1))
