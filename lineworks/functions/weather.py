"""Column expressions for fixed-width surface observation lines.

Positions count from 1, as in the record layout: USAF id 5-10, WBAN id 11-15,
date and time 16-27 (YYYYMMDDHHMM, UTC), report type 42-46, air temperature
88-92 (sign and four digits, tenths of a degree Celsius), its quality code 93.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEMPERATURE = 9999
# Quality codes of the air temperature that pass.
PASSING_QUALITIES = "01459"
MIN_RECORD_LENGTH = 93

TEMPERATURE_PATTERN = r"^[+\-0-9][0-9]{4}$"
TIMESTAMP_PATTERN = r"^[0-9]{12}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1``; null when the line is shorter."""
    line = _c(line)
    return F.when(F.length(line) >= start + length - 1, F.substring(line, start, length))


def usaf(line: Column | str = "line") -> Column:
    """USAF station id, positions 5-10."""
    return field(line, 5, 6)


def wban(line: Column | str = "line") -> Column:
    """WBAN station id, positions 11-15."""
    return field(line, 11, 5)


def year(line: Column | str = "line") -> Column:
    """Observation year as text, positions 16-19."""
    return field(line, 16, 4)


def report_type(line: Column | str = "line") -> Column:
    """Report type, positions 42-46."""
    return field(line, 42, 5)


def observed_at(line: Column | str = "line") -> Column:
    """Observation time as TIMESTAMP_NTZ in UTC wall-clock time; null when invalid."""
    text = field(line, 16, 12)
    ok = text.rlike(TIMESTAMP_PATTERN)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).cast("int"),
            F.substring(text, 5, 2).cast("int"),
            F.substring(text, 7, 2).cast("int"),
            F.substring(text, 9, 2).cast("int"),
            F.substring(text, 11, 2).cast("int"),
            F.lit(0),
        ),
    )


def temperature(line: Column | str = "line") -> Column:
    """Air temperature in tenths of a degree: a sign or digit then four digits, else null."""
    text = field(line, 88, 5)
    return F.when(text.rlike(TEMPERATURE_PATTERN), text.try_cast("int"))


def quality(line: Column | str = "line") -> Column:
    """Quality code of the air temperature, position 93."""
    return field(line, 93, 1)


def status(
    line: Column | str = "line",
    missing: int = MISSING_TEMPERATURE,
    qualities: str = PASSING_QUALITIES,
) -> Column:
    """First rule that applies: malformed, missing, rejected, else valid."""
    line = _c(line)
    t = temperature(line)
    q = quality(line)
    return (
        F.when((F.length(line) < MIN_RECORD_LENGTH) | t.isNull(), F.lit("malformed"))
        .when(t == missing, F.lit("missing"))
        .when(~q.isin(*list(qualities)), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
