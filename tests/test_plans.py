"""Check physical plans for performance problems that small inputs would not reveal."""

import re

import pytest

from tallyline.catalog import JOBS
from tallyline.models.anomalies import score_payments
from tallyline.sources.tables import read_table
from tallyline.workspace import Scratch


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "running_user_totals",
        "trailing_payment_velocity",
        "orders_under_risk_flag",
        "running_channel_totals",
        "message_field_census",
        "province_order_forecast",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_window(
    spark, sample_dir, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, sample_dir), capsys)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_unkeyed_prefix_scan_shuffles_only_chunk_aggregates_to_single_partition(
    spark, sample_dir, capsys
):
    plan = get_query_plan(JOBS["watermark_trace"](spark, sample_dir), capsys)
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n[ :+-]*(\w+\(keys=\[_piece#\d+\])?", plan
    )
    assert len(exchange_inputs) == 1 and exchange_inputs[0].startswith("HashAggregate")
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_query_plan(JOBS["province_gmv"](spark, sample_dir), capsys)
    assert (
        "GreaterThan(amount,0.0)" in plan
        and "ReadSchema: struct<province:string,amount:double>" in plan
    )


def test_unused_nested_row_image_fields_are_pruned(spark, sample_dir, capsys):
    JOBS["ignored_order_changes"](spark, sample_dir).explain("formatted")
    schemas = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert len(schemas) == 4 and not any("channel" in schema for schema in schemas)


def test_ledger_shuffles_and_sorts_changes_once(spark, sample_dir, capsys):
    plan = get_query_plan(JOBS["channel_totals_backfill"](spark, sample_dir), capsys)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["channel", "id"]
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "name", ["order_change_events", "channel_totals_backfill", "ledger_reconciliation"]
)
def test_skewed_order_adds_one_feed_scan_regardless_of_downstream_steps(
    spark, awkward_dir, capsys, monkeypatch, name
):
    plans, original_keep = [], Scratch.keep

    def recording_keep(scratch, df):
        plans.append(get_query_plan(df, capsys))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", recording_keep)
    final_plan = get_query_plan(JOBS[name](spark, awkward_dir), capsys)
    feed_scan_counts = [
        len(re.findall(r"FileScan parquet \[seq#\d+L,[^\]]*op#", plan))
        for plan in (*plans, final_plan)
    ]
    assert feed_scan_counts[0] == feed_scan_counts[-1] == 2 and not any(
        feed_scan_counts[1:-1]
    )
    assert re.search(
        r"hashpartitioning\(id#\d+L, _piece", plans[-1]
    ), "the hot order is still split"
    assert "_piece" not in final_plan


@pytest.mark.parametrize("name", ["top_users_per_province", "hot_user_detection"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, capsys, name
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(JOBS[name](spark, sample_dir), capsys),
    )


def test_anomaly_scoring_does_not_explode_payments_or_broadcast_user_totals(
    spark, awkward_dir, capsys, monkeypatch
):
    plans, original_keep = [], Scratch.keep

    def recording_keep(scratch, df):
        plans.append(get_query_plan(df, capsys))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", recording_keep)
    with Scratch(spark) as scratch:
        final_plan = get_query_plan(
            score_payments(read_table(spark, awkward_dir, "pay_events"), scratch),
            capsys,
        )
    assert not re.search(
        r"posexplode|Aggregate\(keys?=\[seq#", "".join([*plans, final_plan])
    )
    assert not re.search(r"BroadcastHashJoin \[[^\]]*user_id", final_plan)
    assert re.search(
        r"hashpartitioning\(coalesce\(user_id.*_salt", final_plan
    ), "the hot user is still spread"
