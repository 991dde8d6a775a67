"""Lenient release-date parsing, one row at a time, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space removed before parsing.
_STRIP = r"^\s+|\s+$"


def strip_blanks(col: Column) -> Column:
    return F.regexp_replace(col, _STRIP, "")


def parse_release_date(col: Column) -> Column:
    """Parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` into a ``timestamp_ntz`` at midnight.

    Each value is parsed on its own.  Year-only values give 1 January, year-month
    values the first of the month.  Year 0000, dates not in the calendar, other
    layouts and empty strings give null.  The shape is checked first so that the
    cast never accepts looser layouts such as ``2019-1-1``.
    """
    s = strip_blanks(col)
    iso = (
        F.when(s.rlike(r"^\d{4}\z"), F.concat(s, F.lit("-01-01")))
        .when(s.rlike(r"^\d{4}-\d{2}\z"), F.concat(s, F.lit("-01")))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), s)
    )
    day = F.when(F.substring(s, 1, 4) != "0000", iso.try_cast("date"))
    return day.cast("timestamp_ntz")


# The same rule in DuckDB SQL, used by the oracle queries; {c} is the raw column.
RELEASE_DATE_SQL = (
    "CAST(CASE WHEN substr(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), 1, 4) = '0000' THEN NULL "
    "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\d{{4}}') "
    "THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') || '-01-01' AS DATE) "
    "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\d{{4}}-\\d{{2}}') "
    "THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') || '-01' AS DATE) "
    "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
    "THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DATE) END AS TIMESTAMP)"
)


def release_date_sql(column: str) -> str:
    return RELEASE_DATE_SQL.format(c=column)
