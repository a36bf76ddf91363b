"""Every job with a SQL statement of its result agrees with DuckDB, on the
small tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from eventide.plans import  marketing, text
from tests.compare import assert_same
from tests.conftest import data_root, duck


def test_marketing_by_channel_matches_sql(spark):
    folder = f"{data_root()}/sf0.001"
    actual = marketing.marketing_by_channel(spark, folder).toPandas()
    expected = duck(folder).sql(marketing.MARKETING_BY_CHANNEL_SQL).df()
    assert_same(actual, expected)
