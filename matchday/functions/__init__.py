"""Column expressions shared by every job.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""
from matchday.functions.ids import whole_number, is_whole_number
from matchday.functions.labels import compact_label
from matchday.functions.names import fold, name_equals, name_contains, fold_text

__all__ = [
     "whole_number", "is_whole_number",
    "compact_label", "fold", "name_equals", "name_contains", "fold_text",
]
