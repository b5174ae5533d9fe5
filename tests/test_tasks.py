"""Shuffles of facts are shared by more tasks when there are more rows."""

import re

import pytest

from helpers import fact, filing, raw_table
from quarterlens.functions import tasks
from quarterlens.operators import quality, reported
from quarterlens.operators.clean import clean_table
from quarterlens.plans import panel_jobs

FACTS = [fact("a", f"Element{i}", i) for i in range(40)]


@pytest.fixture(autouse=True)
def as_with_large_tables(spark, monkeypatch):
    """Two rows fill a task, and filings are too many for a broadcast."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def clean(spark):
    return clean_table(raw_table(spark, "sub", [filing("a")]), "sub"), clean_table(raw_table(spark, "num", FACTS), "num")


def test_single_quarter_amounts(spark):
    found = reported.standalone_quarter_flows(*clean(spark))
    assert found.count() == 40
    assert found.rdd.getNumPartitions() == 21


def test_restatements(spark):
    assert reported.restated_facts(*clean(spark)).rdd.getNumPartitions() == 21


def test_segments(spark):
    assert reported.segment_breakdown(*clean(spark)).rdd.getNumPartitions() == 21


def test_repeated_keys(spark):
    found = quality.duplicate_keys({"num": clean(spark)[1]})
    assert [r["duplicate_key_rows"] for r in found.collect()] == [0]
    assert ", 21), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_current_facts(spark, tmp_path):
    raw_table(spark, "sub", [filing("a")]).write.parquet(f"{tmp_path}/sub.parquet")
    raw_table(spark, "num", FACTS).write.parquet(f"{tmp_path}/num.parquet")
    found = panel_jobs.parent_current_facts(spark, str(tmp_path))
    assert found.count() == 40
    assert found.rdd.getNumPartitions() == 21


def test_facts_meet_the_tag_map_without_a_shuffle(spark, tmp_path):
    raw_table(spark, "sub", [filing("a")]).write.parquet(f"{tmp_path}/sub.parquet")
    raw_table(spark, "num", [*FACTS, fact("a", "TotalRevenueFromOwnWork", 5)]).write.parquet(f"{tmp_path}/num.parquet")
    found = panel_jobs.filing_kpi_rows(spark, str(tmp_path))
    assert [r["revenue"] for r in found.collect()] == [5]
    assert not re.search(r"hashpartitioning\([^)]*financial_tag", found._jdf.queryExecution().executedPlan().toString())
