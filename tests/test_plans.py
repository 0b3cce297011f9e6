"""Physical plans: built-in operators only, no all-pairs joins, pruned scans."""

from viewscope.jobs import audience, core


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_360_stays_in_the_jvm(spark, data_dir):
    plan = plan_text(core.customer_360(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_one_is_limited_before_the_shuffle(spark, data_dir):
    plan = plan_text(core.clean_search_logs(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_subtotals_do_not_multiply_users(spark, data_dir):
    plan = plan_text(audience.search_audience_cube(spark, str(data_dir / "sf0.001")))
    expanded = [line for line in plan.split("\n") if "Expand" in line]
    assert expanded and not any("user_id" in line for line in expanded)
