"""Readers for the ad log, its raw text and the lookups the jobs use."""

from adlens.sources.tables import read_table
from adlens.sources.log import (
    complete_records,
    ingest_log,
    read_log,
    read_log_by_region,
    scan_raw_log,
    scan_raw_lines,
    typed_log,
)
from adlens.sources.lookups import (
    app_dictionary,
    app_dictionary_lines,
    geo_cache_areas,
    stop_words,
)

__all__ = [
    "read_table", "scan_raw_lines", "scan_raw_log", "complete_records", "typed_log", "ingest_log",
    "read_log", "read_log_by_region", "app_dictionary", "app_dictionary_lines", "stop_words",
    "geo_cache_areas",
]
