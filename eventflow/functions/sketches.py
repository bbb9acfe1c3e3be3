"""Mergeable summaries of numbers, for ``operators.user_code.two_phase_aggregate``."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd


class RelativeQuantiles:
    """Quantiles of a column whose values are off by at most ``error`` of their size.

    Positive numbers are counted in buckets that grow by a constant factor, so
    a summary is small however many rows it stands for, and merging adds
    counts.  Numbers that aren't positive count as 0, and nulls don't count.
    """

    def __init__(self, column: str, quantiles: tuple[float, ...], error: float = 0.01) -> None:
        self.column, self.quantiles = column, quantiles
        self.step = np.log((1 + error) / (1 - error))

    def create(self) -> Counter:
        return Counter()

    def add(self, counts: Counter, rows: pd.DataFrame) -> Counter:
        values = rows[self.column].dropna().to_numpy(dtype=np.float64)
        buckets = np.ceil(np.log(values[values > 0]) / self.step).astype(np.int64)
        for bucket, n in zip(*np.unique(buckets, return_counts=True)):
            counts[int(bucket)] += int(n)
        if zeros := int((values <= 0).sum()):
            counts[None] += zeros
        return counts

    def merge(self, a: Counter, b: Counter) -> Counter:
        a.update(b)
        return a

    def result(self, counts: Counter) -> list[float] | None:
        """Each quantile q as the value of rank ceil(q * n); null without values."""
        if not counts:
            return None
        buckets = sorted(counts, key=lambda b: -np.inf if b is None else b)
        reached = np.cumsum([counts[b] for b in buckets])
        at = np.searchsorted(reached, [max(1, np.ceil(q * reached[-1])) for q in self.quantiles])
        middle = 2 / (1 + np.exp(self.step))  # of a bucket, as a part of its upper end
        return [0.0 if buckets[i] is None else float(np.exp(buckets[i] * self.step) * middle) for i in at]
