"""Wall-clock time without session time-zone effects.

Meter times are zoneless wall-clock values. Converting them with the session
zone would move or drop times that fall in a daylight-saving gap (02:30 on a
spring-forward day does not exist in New York). We instead read every wall-clock
value as UTC, and take calendar parts back from the instant by epoch arithmetic,
so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.parsing import strip

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000

# A text time in the accepted forms: yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss.
WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Session time-zone names that mean UTC itself.
UTC_NAMES = frozenset({"UTC", "ETC/UTC", "GMT", "ETC/GMT", "Z", "+00:00", "UNIVERSAL", "ETC/UNIVERSAL", "ZULU", "ETC/ZULU"})


def session_is_utc(spark) -> bool:
    """True when the session time zone is UTC, so casting a zoneless timestamp to an
    instant is exact and needs no zone rules."""
    return str(spark.conf.get("spark.sql.session.timeZone")).upper() in UTC_NAMES


def wall_clock_to_instant(c: Column | str, utc_session: bool = False) -> Column:
    """A zoneless timestamp as the instant showing the same wall clock in UTC.

    In a UTC session this is a plain cast. Otherwise the instant is rebuilt from
    the wall-clock fields with an explicit UTC zone, which is exact in every
    zone (even inside a daylight-saving gap) but costs more per row.
    """
    c = _col(c)
    if utc_session:
        return c.cast("timestamp")
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )


def to_instant(c: Column | str, data_type: str, utc_session: bool = False) -> Column:
    """Any supported time column as an instant read in UTC.

    ``data_type`` is the Spark simple type name of the column: zoneless
    timestamps are re-read as UTC, instants pass through and text is parsed
    with :func:`parse_wall_clock_text`.
    """
    if data_type == "timestamp_ntz":
        return wall_clock_to_instant(c, utc_session)
    if data_type == "timestamp":
        return _col(c)
    if data_type == "string":
        return parse_wall_clock_text(c, utc_session)
    raise TypeError(f"cannot read a time from a {data_type} column")


def parse_wall_clock_text(c: Column | str, utc_session: bool = False) -> Column:
    """Text in one of the accepted forms as a UTC instant; anything else is null.

    Surrounding white space is ignored; impossible dates such as 31 April give
    null rather than an error. In a UTC session a text that has the right shape
    is parsed once with Spark's timestamp parser; otherwise the fields are
    extracted and assembled with an explicit UTC zone.
    """
    s = strip(c)
    if utc_session:
        return F.when(
            s.rlike(WALL_CLOCK_PATTERN),
            F.try_to_timestamp(F.translate(s, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")),
        )
    part = [F.regexp_extract(s, WALL_CLOCK_PATTERN, i).cast("int") for i in range(1, 7)]
    # make_timestamp would carry a second of 60 into the next minute; it is not a valid time.
    return F.when(
        s.rlike(WALL_CLOCK_PATTERN) & (part[5] < 60),
        F.try_make_timestamp(*part, timezone=F.lit("UTC")),
    )


def instant_to_wall_clock(c: Column | str) -> Column:
    """An instant as the zoneless timestamp of its UTC wall clock."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(instant_date(c)), F.month(instant_date(c)), F.dayofmonth(instant_date(c)),
        instant_hour(c), instant_minute(c), _instant_seconds(c),
    )


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def instant_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    us = _micros(_col(c))
    whole_days = F.call_function("div", us - F.pmod(us, F.lit(_US_PER_DAY)), F.lit(_US_PER_DAY))
    return F.date_from_unix_date(whole_days.cast("int"))


def instant_hour(c: Column | str) -> Column:
    """UTC hour (0-23) of an instant."""
    us = _micros(_col(c))
    return F.call_function("div", F.pmod(us, F.lit(_US_PER_DAY)), F.lit(_US_PER_HOUR)).cast("int")


def instant_minute(c: Column | str) -> Column:
    """UTC minute (0-59) of an instant."""
    us = _micros(_col(c))
    return F.call_function("div", F.pmod(us, F.lit(_US_PER_HOUR)), F.lit(_US_PER_MINUTE)).cast("int")


def _instant_seconds(c: Column) -> Column:
    us = _micros(c)
    return (F.pmod(us, F.lit(_US_PER_MINUTE)) / 1_000_000).cast("decimal(8,6)")
