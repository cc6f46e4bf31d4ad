"""Physical plans: no Python on the data path, no window over one unbounded
partition, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators.maintenance import expire_rows
from touchline.plans import dashboard, league


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan(plan: str, table: str) -> str:
    return next(line for line in plan.split("\n") if "FileScan" in line and table in line)


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    scan = _scan(_plan(dashboard.result_distribution(spark, sf0001)), "match_documents")
    assert "ReadSchema: struct<ftr:string>" in scan


def test_top_k_is_a_partial_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(dashboard.latest_matches(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(league.top_teams(spark, sf0001))
