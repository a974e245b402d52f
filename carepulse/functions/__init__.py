"""Column expressions shared by the table builders and reports.

Every function here takes and returns ``pyspark.sql.Column`` objects built only from Spark's
built-in functions, so they stay inside whole-stage code generation and behave the same with
ANSI mode on or off (no expression here can throw on dirty text).
"""

from carepulse.functions.dates import calendar_columns, parse_work_date, serial_day_to_date
from carepulse.functions.numbers import guarded_ratio, number_or_null, number_or_zero, round_half_away
from carepulse.functions.text import clean_text, file_name_of, is_blank, normalize_header, strip_ws

__all__ = [
    "calendar_columns", "parse_work_date", "serial_day_to_date",
    "guarded_ratio", "number_or_null", "number_or_zero", "round_half_away",
    "clean_text", "file_name_of", "is_blank", "normalize_header", "strip_ws",
]
