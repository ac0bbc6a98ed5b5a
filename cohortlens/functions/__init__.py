"""Column expressions shared by the operators.  All are built-in Spark functions, so
they run inside whole-stage code generation; none calls Python per row."""

from cohortlens.functions.text import (
    after_first, remove_line_breaks, sheet_time, strip_prefix, title_case, trim_unicode,
)

__all__ = ["after_first", "remove_line_breaks", "sheet_time", "strip_prefix",
           "title_case", "trim_unicode"]
