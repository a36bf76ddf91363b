"""Plan checks: no batch job funnels its data through a single partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventide.plans import behavior, text
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark):
    from eventide.plans import traffic
    plan = _plan(traffic.hot_items(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts_s)]" in plan
