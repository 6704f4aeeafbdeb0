"""Plans of the batch reports stay on the JVM: no Python UDF, no cartesian product, pruned scans."""

import contextlib
import io

import pytest

from hamper.plans import checks, commerce, marts, summary, web

REPORTS = [summary.run_monthly_sales_summary, summary.run_net_monthly_revenue, marts.run_fct_order_items,
           checks.run_orphan_reference_report, checks.run_duplicate_row_report,
           commerce.run_order_header_line_reconciliation, commerce.run_refund_lag_percentiles,
           commerce.run_customer_rfm_scores, commerce.run_daily_sales_calendar, web.run_page_transition_counts,
           web.run_landing_page_bounce_rate, web.run_session_depth_and_duration, web.run_checkout_funnel]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_plan_is_jvm_only(spark, data_dir, run):
    plan = _plan(run(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_summary_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(summary.run_monthly_sales_summary(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,price_usd:decimal(18,2)>" in plan or \
        "struct<order_id:bigint,product_id:bigint,price_usd:decimal(18,2)>" in plan
    assert "cogs_usd" not in plan
