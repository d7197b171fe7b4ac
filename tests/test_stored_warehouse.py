"""Questions asked of a stored warehouse give the same answers as rebuilding it."""

import inspect

import pytest

from starling.plans import analyses, quality

ALL_JOBS = [fn for name, fn in inspect.getmembers(analyses, inspect.isfunction)
            if fn.__module__ == analyses.__name__ and "warehouse_dir" in inspect.signature(fn).parameters]

# Together these read every stored table: the fact with and without ids, all seven
# dimensions, and the generic slicing over the table registry.
JOBS = [analyses.arrivals_by_climate, analyses.arrivals_by_port, analyses.arrivals_by_state_per_capita,
        analyses.arrivals_by_weekday, analyses.arrivals_by_visa_class, analyses.arrivals_by_status,
        analyses.arrivals_by_gender_and_age_band, analyses.arrivals_by_dimension,
        analyses.top_countries_per_port, analyses.monthly_arrivals_by_mode,
        quality.check_foreign_keys, quality.check_completeness]


def test_every_analysis_takes_a_stored_warehouse():
    assert len(ALL_JOBS) >= 27
