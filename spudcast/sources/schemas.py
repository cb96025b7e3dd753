"""Schema definitions for every table that the jobs read."""

# Production report fields in file order: (column name, data type, CSV header).
REPORT_FIELDS = (
    ("api_uwi", "string", "API/UWI"),
    ("production_date", "date", "Monthly Production Date"),
    ("monthly_oil", "double", "Monthly Oil"),
    ("monthly_gas", "double", "Monthly Gas"),
    ("monthly_water", "double", "Monthly Water"),
    ("monthly_boe", "double", "Monthly BOE"),
    ("producing_days", "int", "Days"),
    ("producing_month_number", "int", "Producing Month Number"),
    ("oil_per_perf_ft", "double", "Monthly Oil Per perforated Ft"),
    ("production_type", "string", "Production Type"),
    ("well_status", "string", "Well Status"),
    ("reservoir", "string", "Reservoir"),
    ("landing_zone", "string", "DI Landing Zone"),
    ("total_proppant", "double", "Total Proppant"),
    ("total_fluid", "double", "Total Fluid"),
    ("perforated_interval", "double", "Gross Perforated Interval"),
    ("lateral_length", "double", "DI Lateral Length"),
    ("operator_name", "string", "Operator Company Name"),
)
REPORT_TYPES = {name: data_type for name, data_type, _ in REPORT_FIELDS}
REPORT_TITLES = {name: header for name, _, header in REPORT_FIELDS}
REPORT_COLUMNS = tuple(REPORT_TYPES)

_REPORT_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_TYPES.items()
)

SCHEMAS = {
    "monthly_production": f"record_id bigint, {_REPORT_DDL}, received_at timestamp_ntz",
    "ingested": f"line_id bigint, {_REPORT_DDL}",
    "production_files": """
        line_id bigint, file_name string, delivered_at timestamp_ntz, csv_line string""",
    "well_headers": """
        header_id bigint, api_uwi string, operator_name string, well_status string,
        reservoir string, landing_zone string, total_proppant double, total_fluid double,
        perforated_interval double, lateral_length double, updated_at timestamp_ntz""",
    "advisor_requests": """
        request_id bigint, session_id bigint, sent_at timestamp_ntz,
        user_message string, parser_reply string""",
    "advisor_messages": "request_id bigint, sent_at timestamp_ntz, user_message string",
    "message_terms": """
        term string, term_kind string, parameter_name string, base_unit string, factor double""",
    "training_runs": """
        run_id string, experiment_name string, run_status string, model_name string,
        algorithm_name string, started_at timestamp_ntz, ended_at timestamp_ntz,
        run_params array<struct<param_name string, param_value string>>,
        run_tags array<struct<tag_name string, tag_value string>>""",
    "run_metrics": """
        entry_id bigint, run_id string, metric_name string, metric_value double,
        logged_at timestamp_ntz""",
    "best_runs": "run_id string",
    "run_predictions": """
        prediction_id bigint, run_id string, data_split string, reservoir string,
        actual_log double, predicted_log double, scored_at timestamp_ntz""",
    "saved_models": """
        run_id string, base_value double,
        trees array<array<struct<
            feature_name string, threshold double, left_node int, right_node int,
            leaf_value double>>>,
        importances array<struct<feature_name string, importance double>>""",
    "saved_scaler": """
        feature_name string, missing_wells bigint, feature_median double,
        feature_mean double, feature_scale double""",
    "saved_encoders": "feature_name string, classes array<string>",
}
