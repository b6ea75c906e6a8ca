"""Column functions: text, JSON, time, hashing and numeric helpers.

Every function takes and returns ``Column`` objects built from Spark's own
expressions, so they stay inside whole-stage code generation.
"""
from binscope.functions.json import json_string_member, slug_root
from binscope.functions.numeric import rounded_ratio
from binscope.functions.text import char_count, distinct_words, is_blank, word_count
from binscope.functions.time import utc_month, utc_month_start, utc_year, whole_days

__all__ = [
    "char_count",
    "distinct_words",
    "is_blank",
    "json_string_member",
    "rounded_ratio",
    "slug_root",
    "utc_month",
    "utc_month_start",
    "utc_year",
    "whole_days",
    "word_count",
]
