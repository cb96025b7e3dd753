"""Column names and column groups shared across jobs."""

WELL = "api_uwi"
MONTH = "producing_month_number"
RECORD = "record_id"
OPERATOR = "operator_name"
TARGET = "cum_oil_12mo"
LABEL = "label"
SPLIT = "data_split"

FIRST_YEAR_MONTHS = 12

VOLUMES = ("monthly_oil", "monthly_gas", "monthly_water", "monthly_boe")
COMPLETION = ("total_proppant", "total_fluid", "perforated_interval", "lateral_length")
GEOLOGY = ("reservoir", "landing_zone")
MEASURES = (*VOLUMES, "producing_days", MONTH, "oil_per_perf_ft", *COMPLETION)

# Model features, in the order the model expects them.
EARLY_OIL = ("oil_month_1", "oil_month_2", "oil_month_3")
PRODUCTION_FEATURES = (
    *EARLY_OIL,
    "cum_oil_3mo",
    "cum_oil_6mo",
    "peak_monthly_oil",
    "decline_rate_m1_to_m6",
    "avg_gor_12mo",
    "oil_per_perf_ft_m1",
)
NUMERIC_FEATURES = (*COMPLETION, *PRODUCTION_FEATURES, "vintage_year")
CATEGORICAL_FEATURES = (*GEOLOGY, "production_type", "well_status")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
