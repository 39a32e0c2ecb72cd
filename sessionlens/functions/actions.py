"""Expressions over single action rows: time parsing and action kind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid action time: date, one- or two-digit hour, two-digit
# minutes and seconds.  The calendar check is left to the timestamp parser.
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(text: str | Column = "action_time") -> Column:
    """Parse ``yyyy-MM-dd H:mm:ss`` text as a UTC instant; null when invalid.

    Null, empty and malformed text (a ``T`` separator, missing seconds, an
    impossible date such as February 30) all give null, never an error.  The
    explicit ``+0000`` offset makes the instant independent of the session
    time zone.
    """
    t = _col(text)
    return F.when(
        t.rlike(ACTION_TIME_SHAPE),
        F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd H:mm:ss Z")),
    )


def action_kind() -> Column:
    """The kind of an action row, told apart by which columns are set.

    search if a keyword is set, else click if a clicked category or product is
    set, else order, else pay, else a bare page view.
    """
    return (
        F.when(F.col("search_keyword").isNotNull(), F.lit("search"))
        .when(
            F.col("click_category_id").isNotNull() | F.col("click_product_id").isNotNull(),
            F.lit("click"),
        )
        .when(
            F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull(),
            F.lit("order"),
        )
        .when(
            F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull(),
            F.lit("pay"),
        )
        .otherwise(F.lit("view"))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp in UTC, hour zero-padded."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(ts))).cast("string")
