"""Tolerant parsing of numbers written as text.

Delivered files carry padding and junk ('N/A', '-', '1,5', 'abc'). A field is
read as a number only when, after trimming, it is a plain decimal number; the
literal 'NaN' reads as NaN; anything else reads as null, never as an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without the white space around it: spaces, tabs and line breaks."""
    return F.btrim(_col(c), F.lit(" \t\r\n\v\f"))


def parse_double(c: Column | str) -> Column:
    s = strip(c)
    return (
        F.when(s == "NaN", F.lit(float("nan")))
        .when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
    )


def parse_long(c: Column | str) -> Column:
    s = strip(c)
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("long"))
