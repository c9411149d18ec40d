"""Sources and sinks: files, literal tables and message topics."""

from tessera.sources.files import (
    append_parquet,
    literal_table,
    overwrite_parquet,
    read_table,
    scan_csv,
    scan_csv_inferred,
    scan_json_records,
    scan_parquet,
    scan_text,
    table_path,
)

__all__ = [
    "append_parquet",
    "literal_table",
    "overwrite_parquet",
    "read_table",
    "scan_csv",
    "scan_csv_inferred",
    "scan_json_records",
    "scan_parquet",
    "scan_text",
    "table_path",
]
