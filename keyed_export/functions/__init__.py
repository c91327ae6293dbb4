"""Column expressions for keys, values, lines, dates and paths."""

from keyed_export.functions.columns import (
    EXPORT_TIME_ZONE,
    composite_key,
    file_name,
    format_value,
    join_values,
    output_path,
    render_line,
    run_date_prefix,
    split_key,
)
from keyed_export.functions.dates import resolve_run_date

__all__ = [
    "EXPORT_TIME_ZONE",
    "composite_key",
    "file_name",
    "format_value",
    "join_values",
    "output_path",
    "render_line",
    "resolve_run_date",
    "run_date_prefix",
    "split_key",
]
