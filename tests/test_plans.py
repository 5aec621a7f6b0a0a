"""Physical plan properties the jobs rely on at scale."""

import re

from sensorlake.plans import batch


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_metrics_shuffle_once_after_partial_aggregation(spark, sf001):
    df = batch.fused_window_metrics(spark, sf001)
    plan = executed_plan(df)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_avg" in plan and "partial_count" in plan
    assert "struct<value:binary>" in df._jdf.queryExecution().toString()


def test_catalogue_join_is_broadcast(spark, sf001):
    plan = executed_plan(batch.enrich_with_catalogue(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_cross_joins_anywhere(spark, sf001):
    for fn in (batch.readings_with_registry_as_of, batch.unregistered_devices, batch.silent_devices, batch.sensor_daily_report, batch.late_arrivals):
        plan = executed_plan(fn(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__
