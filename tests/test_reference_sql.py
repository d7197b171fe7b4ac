"""Every query with reference SQL returns what the SQL returns, at sf0.01 and on the
table copy with odd rows (NULLs, repeats, repeated keys)."""

import pytest

from starling.plans import analyses, catalog, cleaning, country_names, model, profiling, quality, totals, wide
from starling.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same

QUERIES = {
    "conform_arrivals": cleaning.conform_arrivals,
    "clean_arrivals": cleaning.clean_arrivals,
    "parse_label_catalog": catalog.parse_label_catalog,
    "country_lookup": catalog.country_lookup,
    "clean_temperature": cleaning.clean_temperature,
    "clean_demographics": cleaning.clean_demographics,
    "clean_airports": cleaning.clean_airports,
    "dim_migrant": model.dim_migrant,
    "dim_status": model.dim_status,
    "dim_visa": model.dim_visa,
    "dim_date": model.dim_date,
    "dim_demographics": model.dim_demographics,
    "dim_demographics_city_once": model.dim_demographics_city_once,
    "dim_airport": model.dim_airport,
    "dim_country_temperature": model.dim_country_temperature,
    "fact_arrivals": model.fact_arrivals,
    "fact_arrivals_strict_joins": model.fact_arrivals_strict_joins,
    "preview_fact": model.preview_fact,
    "arrivals_by_climate": analyses.arrivals_by_climate,
    "arrivals_by_climate_and_month": analyses.arrivals_by_climate_and_month,
    "arrivals_by_residence_country": analyses.arrivals_by_residence_country,
    "arrivals_by_port": analyses.arrivals_by_port,
    "arrivals_by_visa_class": analyses.arrivals_by_visa_class,
    "arrivals_by_state_per_capita": analyses.arrivals_by_state_per_capita,
    "monthly_arrivals_by_mode": analyses.monthly_arrivals_by_mode,
    "arrivals_by_weekday": analyses.arrivals_by_weekday,
    "stay_length_by_visa_class": analyses.stay_length_by_visa_class,
    "top_ports_per_airline": analyses.top_ports_per_airline,
    "top_countries_per_port": analyses.top_countries_per_port,
    "port_state_flows": analyses.port_state_flows,
    "late_records_by_extract_month": analyses.late_records_by_extract_month,
    "temperature_trend_by_country": analyses.temperature_trend_by_country,
    "traveller_age_profile_by_country": analyses.traveller_age_profile_by_country,
    "arrivals_by_status": analyses.arrivals_by_status,
    "open_admissions_by_country": analyses.open_admissions_by_country,
    "admission_number_reuse": analyses.admission_number_reuse,
    "port_airport_coverage": analyses.port_airport_coverage,
    "arrivals_by_gender_and_age_band": analyses.arrivals_by_gender_and_age_band,
    "airports_by_country_and_type": analyses.airports_by_country_and_type,
    "decode_labels": catalog.decode_labels,
    "unlisted_codes_report": catalog.unlisted_codes_report,
    "approx_distinct_travellers_by_port": analyses.approx_distinct_travellers_by_port,
    "temperature_date_range": profiling.temperature_date_range,
    "table_shape": profiling.table_shape,
    "distinct_row_check": profiling.distinct_row_check,
    "read_arrival_sample": profiling.read_arrival_sample,
    "check_column_types": profiling.check_column_types,
    "check_row_counts": quality.check_row_counts,
    "check_primary_keys": quality.check_primary_keys,
    "check_foreign_keys": quality.check_foreign_keys,
    "check_completeness": quality.check_completeness,
    "null_profile": profiling.null_profile,
    "loose_sparse_columns": cleaning.loose_sparse_columns,
    "column_summary": profiling.column_summary,
    "temperature_histogram": analyses.temperature_histogram,
    "arrivals_by_dimension": analyses.arrivals_by_dimension,
    "warehouse_quality_report": quality.warehouse_quality_report,
    "ingest_label_catalog": catalog.ingest_label_catalog,
    "stay_length_by_port": analyses.stay_length_by_port,
    "arrivals_by_airport_type": analyses.arrivals_by_airport_type,
    "visitors_present_by_state": analyses.visitors_present_by_state,
    "country_name_overrides": country_names.country_name_overrides,
    "refresh_dashboard_totals": totals.refresh_dashboard_totals,
    "arrivals_wide": wide.arrivals_wide,
}

APPROX = {"approx_distinct_travellers_by_port": ["travellers"]}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, REFERENCE_SQL[name], approx_cols=APPROX.get(name, ()))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, REFERENCE_SQL[name], approx_cols=APPROX.get(name, ()))
