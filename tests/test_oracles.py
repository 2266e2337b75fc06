"""Every job with a SQL statement of its result, compared with DuckDB over the
same tables, at sf0.01 and on the small table copy with nulls and repeats."""

import importlib

import pytest

from tests.oracle import assert_matches_sql

JOBS = [
    ("applicants", "table_update", "TABLE_UPDATE_SQL"),
    ("applicants", "table_delete", "TABLE_DELETE_SQL"),
    ("applicants", "table_merge", "TABLE_MERGE_SQL"),
    ("applicants", "table_sequence", "TABLE_SEQUENCE_SQL"),
    ("applicants", "id_gaps", "ID_GAPS_SQL"),
    ("applicants", "age_batches", "AGE_BATCHES_SQL"),
    ("bills", "missing_date_ranges", "MISSING_DATE_RANGES_SQL"),
    ("bills", "missing_dates", "MISSING_DATES_SQL"),
    ("bills", "active_runs", "ACTIVE_RUNS_SQL"),
    ("bills", "customer_calendar", "CUSTOMER_CALENDAR_SQL"),
    ("bills", "previous_date", "PREVIOUS_DATE_SQL"),
    ("bills", "running_total", "RUNNING_TOTAL_SQL"),
    ("bills", "date_bounds", "DATE_BOUNDS_SQL"),
    ("bills", "amount_lists", "AMOUNT_LISTS_SQL"),
    ("bills", "date_spine", "DATE_SPINE_SQL"),
    ("bills", "ledger", "LEDGER_SQL"),
    ("campaigns", "clean_table", "CLEAN_SQL"),
    ("campaigns", "headers", "HEADERS_SQL"),
    ("campaigns", "spend_parse", "SPEND_PARSE_SQL"),
    ("campaigns", "channel_fix", "CHANNEL_FIX_SQL"),
    ("campaigns", "active_parse", "ACTIVE_PARSE_SQL"),
    ("campaigns", "date_parse", "DATE_PARSE_SQL"),
    ("campaigns", "violations", "VIOLATIONS_SQL"),
    ("campaigns", "date_repair", "DATE_REPAIR_SQL"),
    ("campaigns", "spend_cap", "SPEND_CAP_SQL"),
    ("campaigns", "season_extract", "SEASON_EXTRACT_SQL"),
    ("campaigns", "dedup", "DEDUP_SQL"),
    ("campaigns", "conversion_impute", "CONVERSION_IMPUTE_SQL"),
    ("campaigns", "quality_report", "QUALITY_REPORT_SQL"),
    ("campaigns", "profile", "PROFILE_SQL"),
    ("campaigns", "csv_roundtrip", "CSV_ROUNDTRIP_SQL"),
    ("campaigns", "sample", "SAMPLE_SQL"),
    ("campaigns", "text_fields", "TEXT_FIELDS_SQL"),
    ("campaigns", "channel_weights", "CHANNEL_WEIGHTS_SQL"),
    ("campaigns", "channel_performance", "CHANNEL_PERFORMANCE_SQL"),
    ("credit", "train_test_split", "TRAIN_TEST_SPLIT_SQL"),
    ("credit", "feature_vectors", "FEATURE_VECTORS_SQL"),
    ("credit", "score_recode", "SCORE_RECODE_SQL"),
    ("credit", "auc", "AUC_SQL"),
    ("credit", "confusion_matrix", "CONFUSION_MATRIX_SQL"),
    ("credit", "rates", "BINARY_RATES_SQL"),
    ("credit", "multiclass", "MULTICLASS_METRICS_SQL"),
    ("devices", "catalog_ingest", "CATALOG_INGEST_SQL"),
    ("devices", "latest_catalog", "LATEST_CATALOG_SQL"),
    ("devices", "page_fields", "PAGE_FIELDS_SQL"),
    ("devices", "page_quarantine", "PAGE_QUARANTINE_SQL"),
    ("devices", "description_terms", "DESCRIPTION_TERMS_SQL"),
    ("devices", "description_tokens", "DESCRIPTION_TOKENS_SQL"),
    ("devices", "fixed_term_counts", "FIXED_TERM_COUNTS_SQL"),
    ("devices", "dynamic_term_counts", "DYNAMIC_TERM_COUNTS_SQL"),
    ("devices", "fixed_term_counts_udtf", "FIXED_TERM_COUNTS_SQL"),
    ("devices", "dynamic_term_counts_udtf", "DYNAMIC_TERM_COUNTS_SQL"),
    ("flights", "ingest", "INGEST_SQL"),
    ("flights", "duration_speed", "DURATION_SPEED_SQL"),
    ("flights", "long_routes", "LONG_ROUTES_SQL"),
    ("flights", "route_filter", "ROUTE_FILTER_SQL"),
    ("flights", "enrich", "ENRICH_SQL"),
    ("flights", "delay_features", "DELAY_FEATURES_SQL"),
    ("flights", "delay_by_month_carrier", "DELAY_BY_MONTH_CARRIER_SQL"),
    ("flights", "counts_by_origin", "COUNTS_BY_ORIGIN_SQL"),
    ("flights", "global_stats", "GLOBAL_STATS_SQL"),
    ("flights", "describe", "DESCRIBE_SQL"),
    ("flights", "top_delays", "TOP_DELAYS_SQL"),
    ("flights", "unknown_planes", "UNKNOWN_PLANES_SQL"),
    ("flights", "never_flown", "NEVER_FLOWN_SQL"),
    ("flights", "carrier_summary_sql", "CARRIER_SUMMARY_SQL"),
    ("flights", "date_fields", "DATE_FIELDS_SQL"),
    ("flights", "carrier_month_pivot", "CARRIER_MONTH_PIVOT_SQL"),
    ("flights", "route_delay_report", "ROUTE_DELAY_REPORT_SQL"),
    ("flights", "registry_union", "REGISTRY_UNION_SQL"),
    ("regions", "pivot_sum", "PIVOT_SUM_SQL"),
    ("regions", "pivot_measures", "PIVOT_MEASURES_SQL"),
    ("regions", "unpivot", "UNPIVOT_SQL"),
    ("regions", "repivot", "REPIVOT_SQL"),
    ("salaries", "group_profile", "GROUP_PROFILE_SQL"),
    ("salaries", "group_profile_pandas", "GROUP_PROFILE_SQL"),
    ("salaries", "join_summary", "JOIN_SUMMARY_SQL"),
    ("salaries", "mean_by_designation", "MEAN_BY_DESIGNATION_SQL"),
    ("salaries", "mean_by_designation_udaf", "MEAN_BY_DESIGNATION_SQL"),
    ("salaries", "udf_columns", "UDF_COLUMNS_SQL"),
    ("streams", "flight_delay_stream", "FLIGHT_DELAY_STREAM_SQL"),
    ("streams", "taxi_hourly_stream", "TAXI_HOURLY_STREAM_SQL"),
    ("streams", "taxi_stream_dedup", "TAXI_STREAM_DEDUP_SQL"),
    ("taxi", "trip_clean", "TRIP_CLEAN_SQL"),
    ("taxi", "trip_profile", "PROFILE_SQL"),
    ("taxi", "summary", "SUMMARY_SQL"),
    ("taxi", "fare_quantiles", "FARE_QUANTILES_SQL"),
    ("taxi", "payment_shares", "PAYMENT_SHARES_SQL"),
    ("taxi", "every_nth_trip", "EVERY_NTH_TRIP_SQL"),
    ("taxi", "weighted_amount", "WEIGHTED_AMOUNT_SQL"),
    ("taxi", "weighted_amount_pandas", "WEIGHTED_AMOUNT_SQL"),
    ("taxi", "weighted_amount_pandas", "WEIGHTED_AMOUNT_SQL"),
    ("taxi", "weighted_amount_arrow", "WEIGHTED_AMOUNT_SQL"),
    ("trends", "cohort_retention", "COHORT_RETENTION_SQL"),
    ("trends", "yearly_growth", "YEARLY_GROWTH_SQL"),
    ("trends", "zone_peak_load", "ZONE_PEAK_LOAD_SQL"),
    ("flights", "rule_checks", "RULE_CHECKS_SQL"),
    ("flights", "airport_delay_forecast", "AIRPORT_DELAY_FORECAST_SQL"),
    ("flights", "plane_csv_load", "PLANE_CSV_LOAD_SQL"),
    ("applicants", "version_changes", "VERSION_CHANGES_SQL"),
    ("campaigns", "daily_spend", "DAILY_SPEND_SQL"),
    ("campaigns", "name_check", "NAME_CHECK_SQL"),
    ("devices", "price_history", "PRICE_HISTORY_SQL"),
    ("devices", "price_in_force", "PRICE_IN_FORCE_SQL"),
    ("flight_links", "delay_carryover", "DELAY_CARRYOVER_SQL"),
    ("flight_links", "one_stop_routes", "ONE_STOP_ROUTES_SQL"),
    ("flight_links", "delay_histogram", "DELAY_HISTOGRAM_SQL"),
    ("fares", "typical_fare", "TYPICAL_FARE_SQL"),
    ("streams", "taxi_zone_spells", "TAXI_ZONE_SPELLS_SQL"),
    ("salaries", "name_matches", "NAME_MATCHES_SQL"),
    ("campaigns", "channel_matches", "CHANNEL_MATCHES_SQL"),
    ("users", "current_settings", "CURRENT_SETTINGS_SQL"),
    ("taxi", "weighted_amount_rows", "WEIGHTED_AMOUNT_SQL"),
    ("taxi", "fare_log_scale", "FARE_LOG_SCALE_SQL"),
    ("taxi", "fare_log_scale_pandas", "FARE_LOG_SCALE_SQL"),
    ("taxi", "math_fields", "MATH_FIELDS_SQL"),
    ("taxi", "late_and_bad_trips", "LATE_AND_BAD_TRIPS_SQL"),
    ("users", "theme_extract", "THEME_EXTRACT_SQL"),
    ("users", "theme_counts", "THEME_COUNTS_SQL"),
    ("users", "first_seen", "FIRST_SEEN_SQL"),
    ("users", "settings_slice", "SETTINGS_SLICE_SQL"),
    ("trip_days", "late_reload", "LATE_RELOAD_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", JOBS, ids=[f"{m}.{j}" for m, j, _ in JOBS])
def test_job_matches_sql(spark, data_root, scale, module, job, sql):
    mod = importlib.import_module(f"tidewater.plans.{module}")
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(getattr(mod, job)(spark, data_dir), getattr(mod, sql), data_dir)
