"""Plan checks: filters and column pruning reach the scans, and the roll-ups stay in the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyspark import jobs
from tallyspark.operators import clean, integrity
from tallyspark.sources import sheets
from tallyspark.sources.tables import Tables

from conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_vote_scan_gets_the_contest_filter_and_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = formatted_plan(clean.counted_votes(t.votes, t.contests))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("In(contest" in line and "GreaterThanOrEqual(votes,0)" in line for line in pushed)
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    for unused in ("prov_name", "muni_name", "loc_name", "venue_name", "table_no"):
        assert unused not in schema


def test_turnout_scan_gets_the_contest_filter(spark):
    plan = formatted_plan(jobs.venue_turnout(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(contest" in plan


@pytest.mark.parametrize("name, names", [("venue_turnout", {"venue_name", "loc_name"}), ("turnout_by_level", set()), ("venue_results", {"venue_name"})])
def test_turnout_scan_reads_only_needed_columns(spark, name, names):
    plan = formatted_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line and "registered" in line)
    unused = {"prov_name", "muni_name", "loc_name", "venue_name", "table_no", "valid_real", "cast_real"} - names
    assert all(column in schema for column in names) and not any(column in schema for column in unused)


@pytest.mark.parametrize(
    "name",
    [
        "venue_results",
        "scope_summary",
        "turnout_by_level",
        "party_share_table",
        "fold_others",
        "reallocate_runoff",
        "territory_rollup",
        "tally_integrity_report",
    ],
)
def test_roll_ups_run_without_python(spark, name):
    plan = formatted_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_hull_reduces_points_in_every_partition_before_merging(spark):
    plan = formatted_plan(jobs.hull_centroid(spark, data_dir("sf0.01")))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" in plan
    assert plan.index("FlatMapGroupsInPandas") < plan.index("MapInPandas")


def test_venues_meet_small_tables_without_a_shuffle(spark):
    """Scope winners are small, so they are sent to the venues rather than venues dealt out by scope."""
    plan = jobs.winner_share_by_venue(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "scope_id" not in "".join(line for line in plan.splitlines() if "hashpartitioning" in line)


@pytest.mark.parametrize("cleaned", ["counted_votes", "clean_turnout"])
def test_rows_are_dealt_out_by_their_number_before_copies_are_sought(spark, monkeypatch, cleaned):
    """A task that sought copies among all rows it reads would need more memory the larger the table."""
    t = Tables(spark, data_dir("sf0.001"))
    rows = t.votes if cleaned == "counted_votes" else t.turnout
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 10)
    df = getattr(clean, cleaned)(rows, t.contests)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange") :]
    assert df.rdd.getNumPartitions() > rows.count() // 20


def test_integrity_checks_deal_rows_out_by_their_number(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = integrity.tally_integrity_report(t.turnout, t.votes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_published_and_workbook_votes_are_dealt_out_by_their_number(spark):
    plan = jobs.published_tally_check(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_columns_of_a_sheet_are_looked_up_once_per_header(spark):
    """Looked up again for each data row, they took most of the time of reading the sheets."""
    t = Tables(spark, data_dir("sf0.001"))
    turnout, _ = sheets.split_turnout_votes(t.sheet_rows, t.contests)
    plan = turnout._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" in plan and "array_position" not in plan[: plan.index("Join")]
