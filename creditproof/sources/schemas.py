"""DDL schemas for all input tables, keyed by table name."""

SCHEMAS = {
    # One row per ingested facility snapshot. Rows with the same record_id are duplicates.
    "raw_portfolio": """
        record_id bigint, facility_id bigint, customer_id bigint, obs_date date, cohort_quarter string,
        segment string, industry string, region string, rating_grade bigint, pd_score int,
        predicted_pd double, default_12m int, predicted_lgd double, realized_lgd double,
        recovery_months int, credit_limit double, current_drawn double, predicted_ccf double,
        ead_at_default double, override_flag int, pd_post_override double, source_system string,
        loaded_at timestamp_ntz
    """,
    # One row per line of a source text file.
    "portfolio_extract": """
        line_id bigint, file_name string, line_no int, line_text string, received_at timestamp_ntz
    """,
    # Subsequent updates (U) and deletes (D) of snapshots.
    "portfolio_corrections": """
        correction_id bigint, facility_id bigint, obs_date date, change_type string, segment string,
        predicted_pd double, default_12m int, realized_lgd double, reason string,
        issued_at timestamp_ntz, received_at timestamp_ntz
    """,
    # Analyst requests to override a facility's PD.
    "pd_overrides": """
        override_id bigint, facility_id bigint, valid_from date, valid_until date, pd_pre_override double,
        pd_post_override double, decision string, reason_code string, analyst string,
        justification string, entered_at timestamp_ntz
    """,
    # Default events recorded by the workout unit.
    "default_register": """
        default_id bigint, facility_id bigint, customer_id bigint, default_date date, default_reason string,
        ead_at_default double, closed_date date, outcome string, reported_at timestamp_ntz
    """,
    # Post-default cash flows.
    "workout_cashflows": """
        cashflow_id bigint, default_id bigint, value_date date, flow_type string, amount double,
        booked_at timestamp_ntz
    """,
    # Findings from previous validation runs.
    "finding_history": """
        finding_id string, model_name string, module_name string, test_name string, segment string,
        severity int, metric_name string, metric_value double, threshold double, rag_status string,
        finding_text string, recommendation string, finding_date date, closed_date date
    """,
    # Facility attributes from the contract system, one row per facility.
    "facility_terms": "facility_id bigint, asset_class string, maturity_date date, model_name string",
    # LGD model estimates, each effective from its estimate_date.
    "lgd_estimates": """
        estimate_id bigint, facility_id bigint, estimate_date date, predicted_lgd double, received_at timestamp_ntz
    """,
    # The PD band and assigned PD of each rating grade.
    "master_scale": "rating_grade bigint, pd_lower double, pd_upper double, grade_pd double",
    # Stress shocks by scenario and segment.
    "stress_scenarios": """
        scenario_row_id bigint, scenario string, segment string, pd_multiplier double,
        recovery_haircut double, ccf_add_on double
    """,
    # RAG thresholds by profile and metric.
    "threshold_profiles": """
        threshold_id bigint, profile_name string, metric string, green_limit double, amber_limit double
    """,
}
