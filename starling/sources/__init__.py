"""Readers and writers."""

from starling.sources.tables import read_source, source_path
from starling.sources.conform import conform_schema, conform_arrivals_df
from starling.sources.text_extract import read_arrival_sample_df, read_text_extract
from starling.sources.labels import (
    parse_label_lines, read_label_files, country_lookup_df, VISA_CLASSES,
)
from starling.sources.sinks import write_parquet, read_parquet, write_csv, read_csv
from starling.sources.csv import read_delimited, read_demographics_text, read_with_broken_records, scan_airports_text

__all__ = [
    "read_source", "source_path", "conform_schema", "conform_arrivals_df",
    "read_arrival_sample_df", "read_text_extract", "parse_label_lines", "read_label_files",
    "country_lookup_df", "VISA_CLASSES", "write_parquet", "read_parquet", "write_csv", "read_csv",
    "read_delimited", "read_demographics_text", "read_with_broken_records", "scan_airports_text",
]
