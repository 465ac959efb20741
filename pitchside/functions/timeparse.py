"""Date and time parsing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_ZONE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kickoff_instant(text: Column | str) -> Column:
    """Feed kickoff text to an instant (TIMESTAMP).

    Accepts '2022-08-06T15:00:00Z', '2022-08-06T16:00:00+01:00' and zone-free
    '2022-08-06 15:00:00', which is UTC. Anything else gives null. Zone-free text
    gets an explicit 'Z' so the session zone never enters the parse.
    """
    t = _col(text)
    normalised = F.when(
        t.rlike(_NO_ZONE), F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))
    ).otherwise(t)
    return F.try_to_timestamp(normalised, F.lit(_ZONED_FORMAT))


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant as a zone-free TIMESTAMP_NTZ holding its UTC wall-clock time.

    Built from the epoch offset, so it does not depend on the session zone the
    way a plain cast to timestamp_ntz does.
    """
    micros = F.unix_micros(_col(instant))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def day_first_date(text: Column | str) -> Column:
    """Parse 'dd/mm/yy' or 'dd/mm/yyyy'; yy 69-99 is 19yy, 00-68 is 20yy.

    Null, blank or impossible dates (31/02/21) give null.
    """
    t = F.trim(_col(text))
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
    day = F.regexp_extract(t, pattern, 1)
    month = F.regexp_extract(t, pattern, 2)
    year_text = F.regexp_extract(t, pattern, 3)
    year = F.when(F.length(year_text) == 2, two_digit_year(year_text)).otherwise(
        year_text.try_cast("int")
    )
    iso = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(t.rlike(pattern), F.try_to_date(iso, "y-M-d"))


def two_digit_year(yy: Column) -> Column:
    """Century expansion of a two-digit year: 69-99 is 19yy, otherwise 20yy."""
    n = yy.try_cast("int")
    return F.when(n >= 69, n + 1900).otherwise(n + 2000)


def season_of_date(d: Column | str, start_month: int = 8) -> Column:
    """Season year of a date: its year from the start month on, else the year before."""
    x = _col(d)
    return F.when(F.month(x) >= start_month, F.year(x)).otherwise(F.year(x) - 1)


def season_code(season: Column | str) -> Column:
    """Four-digit archive season code: 1999 gives '9900', 2020 gives '2021'."""
    s = _col(season)
    return F.format_string("%02d%02d", F.pmod(s, F.lit(100)), F.pmod(s + 1, F.lit(100)))
