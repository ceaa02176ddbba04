"""Tests for distributed row numbering, running totals and joins."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanbook.operators import joins
from loanbook.operators.joins import broadcast_if_small, join_null_safe, join_summaries
from loanbook.operators.numbering import add_row_numbers
from loanbook.operators.ordering import running_totals

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def broadcast_limit(configure):
    """Disable automatic broadcast joins and return a setter for the lookup broadcast size limit."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda size: configure(joins.BROADCAST_LIMIT_SETTING, size)


def make_sparse_positions():
    rng = random.Random(0)
    positions = [
        -(2**63),
        2**63 - 1,
        2**40,
        *range(-70, 200),
        *rng.sample(range(200, 10**6), 900),
    ]
    rng.shuffle(positions)
    return positions


def assert_numbered_in_order(numbered_df):
    expected = {
        position: number
        for number, position in enumerate(sorted(make_sparse_positions()), 1)
    }
    assert dict(numbered_df.collect()) == expected


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [0, 10**6])
def test_row_numbers_are_consecutive_for_sparse_positions(
    spark, broadcast_limit, limit
):
    broadcast_limit(limit)
    df = spark.createDataFrame(pa.table({"at": make_sparse_positions()}))
    assert_numbered_in_order(add_row_numbers(df, "at", "number"))


@pytest.mark.parametrize("layout", ["runs", "interleaved", "one swap"])
def test_row_numbering_shuffles_only_unsorted_or_overlapping_files(
    spark, tmp_path, broadcast_limit, layout
):
    broadcast_limit(2_000)
    positions = sorted(make_sparse_positions())
    files = {
        "runs": [positions[700:], positions[:300], positions[300:700]],
        "interleaved": [positions[0::2], positions[1::2]],
        "one swap": [[*positions[:5], positions[6], positions[5], *positions[7:]]],
    }[layout]
    for index, file_positions in enumerate(files):
        pq.write_table(
            pa.table({"at": file_positions}), tmp_path / f"{index}.parquet", 100
        )
    numbered_df = add_row_numbers(spark.read.parquet(str(tmp_path)), "at", "number")
    assert_numbered_in_order(numbered_df)
    assert ("hashpartitioning" in executed_plan(numbered_df)) == (layout != "runs")


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(0)
    groups = rng.choices(["hot", "hot", "hot", "cold", None], k=2_000)
    rows = [
        {"g": g, "at": position, "x": rng.randint(-5, 9)}
        for position, g in enumerate(groups)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    totals = running_totals(df, [F.desc("at")], {"x": "x"}, within=["g"]).collect()
    assert len(totals) == len(rows)
    for group in set(groups):
        group_rows = sorted(
            (row for row in totals if row.g == group), key=lambda row: -row.at
        )
        expected = list(accumulate(row.x for row in group_rows))
        assert [row.running_x for row in group_rows] == expected
        assert {row.total_x for row in group_rows} == {expected[-1]}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, broadcast_limit, limit, is_broadcast
):
    broadcast_limit(limit)
    joined_df = spark.range(1_000).join(broadcast_if_small(spark.range(50)), "id")
    assert len(joined_df.collect()) == 50
    assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(pa.table({"key": ["a", None, "b"]}))
    right_df = spark.createDataFrame(pa.table({"key": ["a", None], "value": [1, 2]}))
    joined_df = join_null_safe(left_df, right_df, ["key"], "left")
    assert dict(joined_df.collect()) == {"a": 1, None: 2, "b": None}


def test_join_summaries_returns_nulls_for_empty_summary(spark):
    assert join_summaries(spark.range(4, 5), spark.range(0).toDF("none")).collect() == [
        (4, None)
    ]
