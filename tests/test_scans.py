"""Queries limit their portfolio scans and use column pruning and predicate pushdown."""

import re
import uuid

import pytest

from creditproof.queries import catalog


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        ("pd_auc_overall", "predicted_pd default_12m", "In(default_12m, [0,1])"),
        (
            "pd_psi_summary_base_edges",
            "obs_date predicted_pd",
            "GreaterThanOrEqual(obs_date,2021-01-01)",
        ),
        (
            "lgd_accuracy_overall",
            "default_12m predicted_lgd realized_lgd",
            "EqualTo(default_12m,1)",
        ),
        (
            "default_flag_reconciliation",
            "record_id facility_id obs_date default_12m",
            "IsNotNull(obs_date)",
        ),
        (
            "override_approval_audit",
            "record_id facility_id obs_date override_flag pd_post_override",
            "IsNotNull(obs_date)",
        ),
        (
            "rating_migration_matrix",
            "record_id facility_id obs_date rating_grade default_12m loaded_at",
            "LessThanOrEqual(rating_grade,10)",
        ),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, capsys, name, columns, pushed_filter
):
    catalog()[name](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    (schema,), (filters,) = (
        re.findall(rf"{heading}: (.*)", plan)
        for heading in ("ReadSchema", "PushedFilters")
    )
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert pushed_filter in filters


def capture_physical_plans(spark, query_name, data_dir):
    """Run a query with adaptive execution disabled and return the physical plan of each execution it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.sparkContext.setJobDescription(description := uuid.uuid4().hex)
    try:
        catalog()[query_name](spark, data_dir).collect()
    finally:
        spark.sparkContext.setJobDescription(None)
        spark.conf.unset("spark.sql.adaptive.enabled")
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]


def get_portfolio_scan_columns(plans):
    """Return the columns read by each portfolio scan, ignoring counts that read no columns."""
    scan_pattern = (
        r"Location: .*raw_portfolio.*\n(?:PushedFilters.*\n)?ReadSchema: struct<(.+)>"
    )
    schemas = re.findall(scan_pattern, "\n".join(plans))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_full_report_shares_scans_and_summary_skips_breakdowns(spark, sample_dir):
    report_scans = get_portfolio_scan_columns(
        capture_physical_plans(spark, "report_bundle", sample_dir)
    )
    summary_scans = get_portfolio_scan_columns(
        capture_physical_plans(spark, "executive_summary", sample_dir)
    )
    assert 0 < len(summary_scans) < len(report_scans) <= 9
    assert not any(
        "segment" in columns and "pd_post_override" in columns
        for columns in summary_scans
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_cleaning_scans_and_shuffles_full_rows_once(spark, sample_dir):
    plans = capture_physical_plans(spark, "portfolio_clean", sample_dir)
    assert sorted(map(len, get_portfolio_scan_columns(plans))) == [2, 23]
    assert len(re.findall(r"\) Exchange\nInput \[\d\d\]", "\n".join(plans))) == 1
