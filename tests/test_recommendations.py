"""Recommendations: what must always hold, and the share of hidden purchases they find."""

from __future__ import annotations

import random

import pytest

from tallyhouse import jobs

from .conftest import sf_dir


def test_recommendations_find_what_customers_buy_next(spark):
    rows = {r.method: r.share for r in jobs.recommendation_quality(spark, sf_dir("sf0.01")).collect()}
    assert rows["most bought"] > 0 and rows["recommended"] >= 0.9 * rows["most bought"]
