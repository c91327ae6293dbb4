"""Column expressions that name, render and date the exported files.

Every function returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation and never
calls back into Python.  None of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyed_export.functions.names import ColumnOrName, col

#: Time zone whose calendar day names the dated export folder.
EXPORT_TIME_ZONE = "America/New_York"

#: Separator between the division and department numbers of a group key.
KEY_SEPARATOR = "_"

#: Separator between the fields of an export line.
FIELD_SEPARATOR = ","

#: Extension of every exported file.
FILE_EXTENSION = ".csv"

_MICROS_PER_DAY = 86_400_000_000


def format_value(value: ColumnOrName) -> Column:
    """Render an integer as plain decimal text: no padding, grouping or plus sign.

    A minus sign is kept and no leading zero is restored, so reading the text
    back as a 64-bit integer gives the original value.
    """
    return col(value).cast("bigint").cast("string")


def composite_key(division: ColumnOrName = "LocNbr", department: ColumnOrName = "DeptNbr") -> Column:
    """Build the group key ``'<division>_<department>'`` from two integers.

    Both numbers are plain decimal and always separated, so ``(1, 11)`` and
    ``(11, 1)`` give the distinct keys ``1_11`` and ``11_1``.  A null number
    gives a null key; validate the columns first (``require_long_columns``).
    """
    return F.concat(format_value(division), F.lit(KEY_SEPARATOR), format_value(department))


def split_key(group_key: ColumnOrName = "group_key") -> tuple[Column, Column]:
    """Recover the division and department texts of a group key.

    The division is the text before the first underscore and the department
    the text after it, both exactly as written, so ``'-1_-2'`` gives ``'-1'``
    and ``'-2'``.
    """
    key = col(group_key)
    division = F.substring_index(key, KEY_SEPARATOR, 1)
    department = F.regexp_extract(key, r"^[^_]*_(.*)$", 1)
    return division, department


def join_values(values: ColumnOrName = "upcs") -> Column:
    """Concatenate an array of integers into one text with a comma before each.

    ``[3, 10]`` gives ``',3,10'``: it starts with a comma and has no trailing
    one.  The array order is kept.
    """
    as_text = F.transform(col(values), lambda v: format_value(v))
    return F.concat(F.lit(FIELD_SEPARATOR), F.array_join(as_text, FIELD_SEPARATOR))


def render_line(
    division: ColumnOrName = "LocNbr",
    department: ColumnOrName = "DeptNbr",
    values: ColumnOrName = "upcs",
) -> Column:
    """Build an export line ``'<division>,<department>,<v1>,...,<vn>'``.

    The line has ``2 + n`` fields, no spaces, quotes, header, trailing comma
    or newline; the array order is kept.
    """
    return F.concat(format_value(division), F.lit(FIELD_SEPARATOR), format_value(department), join_values(values))


def run_date_prefix(instant: ColumnOrName) -> Column:
    """Give the New York calendar date of an instant as ``'yyyyMMdd'``.

    The instant is shifted to New York wall-clock time with the zone's
    daylight-saving rules and the day is taken from the shifted epoch value,
    so the result is the same in every session time zone.
    """
    wall_clock = F.unix_micros(F.from_utc_timestamp(col(instant), EXPORT_TIME_ZONE))
    whole_days = (wall_clock - F.pmod(wall_clock, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    day = F.date_from_unix_date(whole_days.cast("int"))
    return F.date_format(day, "yyyyMMdd")


def file_name(group_key: ColumnOrName = "group_key") -> Column:
    """Base name of a group's export file, ``'<group_key>.csv'``."""
    return F.concat(col(group_key), F.lit(FILE_EXTENSION))


def output_path(run_date: str | Column, group_key: ColumnOrName = "group_key") -> Column:
    """Path of a group's export file relative to the destination root.

    Gives ``'<run date>/<group_key>.csv'`` with no shard number or compression
    suffix; distinct keys give distinct paths.  ``run_date`` is the literal
    ``'yyyyMMdd'`` text or a column holding it.
    """
    date = F.lit(run_date) if isinstance(run_date, str) else run_date
    return F.concat(date, F.lit("/"), file_name(group_key))
