"""Probabilities that Spark has no function for."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def at_most(total: int, success: int, rate: float) -> float:
    """The chance of at most ``success`` successes in ``total`` independent trials that each
    succeed at ``rate`` (between 0 and 1, both excluded); 0 if below 1e-300."""
    if success >= total:
        return 1.0
    if success > total * rate:  # the other tail is the short one
        return 1.0 - at_most(total, total - success - 1, 1.0 - rate)
    # Terms shrink away from the mean; those left out add less than a part in 1e100.
    fewer = success - np.arange(min(success, 100 + int(12 * math.sqrt(total))), dtype=float)
    ratios = np.cumsum(np.log(fewer / (total - fewer + 1)) + math.log1p(-rate) - math.log(rate))
    largest = math.lgamma(total + 1) - math.lgamma(success + 1) - math.lgamma(total - success + 1) \
        + success * math.log(rate) + (total - success) * math.log1p(-rate)
    chance = largest + math.log1p(np.exp(ratios).sum())
    return math.exp(chance) if chance >= math.log(1e-300) else 0.0


@F.pandas_udf(T.DoubleType())
def chance_of_at_most(total: pd.Series, success: pd.Series, rate: pd.Series) -> pd.Series:
    """``at_most`` as a column function, for aggregated rows without NULLs."""
    return pd.Series([at_most(int(n), int(k), p) for n, k, p in zip(total, success, rate)], dtype="float64")
