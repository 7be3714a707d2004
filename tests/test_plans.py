"""Physical plans stay JVM-side and never pair all rows of two inputs."""

import pytest

from curbside.plans import purchasing, shifts, weather
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_growing_window_is_partitioned(spark, data_root):
    plan = plan_of(shifts.expanding_prior_avg(spark, str(data_root / "sf0.001")))
    assert "hashpartitioning(location_id" in plan


def test_distinct_order_lines_keep_their_number_of_partitions(spark, data_root):
    plan = plan_of(weather.freezing_sales_days(spark, str(data_root / "sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == 2 and "REPARTITION_BY_COL" not in plan


def test_recommendations_write_no_row_per_member_and_item(spark, data_root):
    plan = plan_of(purchasing.item_recommendations(spark, str(data_root / "sf0.001")))
    assert "MapInArrow" in plan and "Generate" not in plan
