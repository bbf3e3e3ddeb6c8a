"""Binomial chances against exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from lumenlog.functions.chances import at_most


@pytest.mark.parametrize("total", [1, 2, 17, 400])
@pytest.mark.parametrize("rate", [Fraction(1, 1000), Fraction(1, 2), Fraction(19, 20)])
def test_equals_exact_sum(total, rate):
    for success in {0, 1, total // 3, total // 2, total - 1, total}:
        exact = sum(math.comb(total, k) * rate ** k * (1 - rate) ** (total - k) for k in range(success + 1))
        assert at_most(total, success, float(rate)) == pytest.approx(float(exact), rel=1e-9, abs=1e-300)


def test_large_and_impossible_numbers():
    assert at_most(10**9, 5 * 10**8, 0.5) == pytest.approx(0.5, abs=1e-4)
    assert at_most(10**6, 0, 0.9) == 0.0 and at_most(0, 0, 0.5) == 1.0
