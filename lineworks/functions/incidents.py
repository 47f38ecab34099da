"""Column expressions for tab-separated incident extract lines.

Fields count from 0: x 0 and y 1 (state plane feet), report number 2, report
time 3, offense 4, statute 5, zone 6, latitude 7, longitude 8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
REPORTED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"

# Default centre of the distance jobs, in state plane feet, and the unit factor.
CENTRE_X = 1354326.897
CENTRE_Y = 411447.7828
METRES_PER_FOOT = 0.3048


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str = "line") -> Column:
    """TAB split without quoting or trimming; trailing empty fields dropped."""
    return F.split(F.regexp_replace(_c(line), F.lit("\t+\\z"), F.lit("")), "\t")


def field(fields_col: Column | str, i: int) -> Column:
    """Field ``i`` (from 0), null when absent."""
    return F.get(_c(fields_col), i)


def decimal(text: Column) -> Column:
    """A decimal number as DOUBLE; null for anything else (empty, NA, junk)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def reported(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM`` as TIMESTAMP_NTZ; null when not a valid date-time."""
    return F.when(
        text.rlike(REPORTED_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).cast("int"),
            F.substring(text, 6, 2).cast("int"),
            F.substring(text, 9, 2).cast("int"),
            F.substring(text, 12, 2).cast("int"),
            F.substring(text, 15, 2).cast("int"),
            F.lit(0),
        ),
    )


def distance_m(
    x: Column | str,
    y: Column | str,
    cx: float | Column = CENTRE_X,
    cy: float | Column = CENTRE_Y,
    metres_per_unit: float = METRES_PER_FOOT,
) -> Column:
    """Planar distance in metres: square, add, root, then scale (in that order)."""
    dx = _c(x) - cx
    dy = _c(y) - cy
    return F.sqrt(dx * dx + dy * dy) * F.lit(metres_per_unit)


def coordinates(lat: Column | str, lon: Column | str) -> Column:
    """KML coordinate text: longitude, latitude, altitude; the texts are copied as is."""
    return F.concat(_c(lon), F.lit(","), _c(lat), F.lit(",0.000000"))
