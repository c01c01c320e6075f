"""Scalar column expressions.

Every helper returns a :class:`pyspark.sql.Column` made of built-in
functions. Time helpers are written so that results do not depend on the
session time zone: text is parsed and rendered as UTC explicitly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# RFM segment bands: the first band whose minimum score is reached wins,
# and scores below every band are "lost".
RFM_SEGMENT_BANDS = (
    (13, "champions"),
    (10, "loyal_customers"),
    (7, "potential_loyalists"),
    (5, "at_risk"),
)
RFM_DEFAULT_SEGMENT = "lost"

# Text forms of run times in the ingest control log: the run id form, and
# the plain form some writers used.
RUN_ID_PATTERN = "yyyy-MM-dd-HH:mm:ss"
PLAIN_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim ASCII spaces from both ends (tabs stay), then lower-case."""
    return F.lower(F.trim(_col(email)))


def title_case(text: ColumnOrName) -> Column:
    """Upper-case the first letter of each space-separated word, lower the rest."""
    return F.initcap(_col(text))


def is_missing_text(text: ColumnOrName) -> Column:
    """True when the value is NULL or the empty string."""
    c = _col(text)
    return c.isNull() | (c == F.lit(""))


def is_equal_flag(c: ColumnOrName, value) -> Column:
    """Exact, case-sensitive equality where NULL gives false instead of NULL."""
    return _col(c).eqNullSafe(F.lit(value))


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The calendar date of the parts, or NULL when a part is NULL or no such date exists.

    Validity is checked before ``make_date`` runs, so impossible dates such as
    February 30th give NULL even with ANSI mode on.
    """
    y, m, d = _col(year), _col(month), _col(day)
    month_ok = y.between(1, 9999) & m.between(1, 12)
    first_of_month = F.make_date(y, m, F.lit(1))
    valid = month_ok & d.between(1, F.dayofmonth(F.last_day(first_of_month)))
    return F.when(valid, F.make_date(y, m, d))


def day_of_key(date_key: ColumnOrName) -> Column:
    """The date of a Julian day number, as the sales fact's date keys are (2440588 is 1970-01-01)."""
    return F.date_from_unix_date((_col(date_key) - F.lit(2440588)).cast("int"))


def age_in_years(birth_date: ColumnOrName, as_of: dt.date | ColumnOrName | None = None) -> Column:
    """Whole years from birth to ``as_of``, counted as days divided by 365, floored."""
    ref = F.current_date() if as_of is None else (
        F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of))
    return F.floor(F.datediff(ref, _col(birth_date)) / F.lit(365))


def audit_timestamp(now: dt.datetime | None = None) -> Column:
    """The audit time stamped on every written row: ``now`` or the query start time."""
    return F.current_timestamp() if now is None else F.lit(to_utc(now))


def to_utc(ts: dt.datetime) -> dt.datetime:
    """Attach UTC to a naive datetime; convert an aware one to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def utc_wall_clock(ts: ColumnOrName) -> Column:
    """The UTC wall-clock reading of a timestamp, as ``timestamp_ntz``."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_year_text(ts: ColumnOrName) -> Column:
    """Year of a timestamp in UTC as unpadded text, e.g. ``'2024'``."""
    return F.year(utc_wall_clock(ts)).cast("string")


def utc_month_text(ts: ColumnOrName) -> Column:
    """Month of a timestamp in UTC as unpadded text, e.g. ``'3'``."""
    return F.month(utc_wall_clock(ts)).cast("string")


def iso_text(ts: ColumnOrName) -> Column:
    """UTC time rendered as ISO text with microseconds."""
    return F.date_format(utc_wall_clock(ts), ISO_MICROS_PATTERN)


def run_id_text(ts: ColumnOrName) -> Column:
    """UTC time rendered in the run id form ``yyyy-MM-dd-HH:mm:ss``."""
    return F.date_format(utc_wall_clock(ts), RUN_ID_PATTERN)


def parse_utc_text(text: ColumnOrName) -> Column:
    """Parse run-time text in either control-log form as a UTC instant.

    A ``Z`` is appended and parsed as the zone, so the result does not depend
    on the session time zone. Text in neither form gives NULL.
    """
    zoned = F.concat(_col(text), F.lit("Z"))
    return F.coalesce(
        F.try_to_timestamp(zoned, F.lit(RUN_ID_PATTERN + "X")),
        F.try_to_timestamp(zoned, F.lit(PLAIN_TIME_PATTERN + "X")),
    )


def gross_profit(net_paid: ColumnOrName, quantity: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Amount paid minus quantity times unit cost, exact in decimal; NULL if any input is."""
    return _col(net_paid) - _col(quantity) * _col(unit_cost)


def margin_pct(profit: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Profit as a percentage of revenue, rounded half-up to two places.

    NULL when revenue is zero or either input is NULL. Both must be decimals
    with two places: the quotient of whole cents is rounded once, by integer
    division, since a decimal division would round it to six places first.
    """
    part, whole = [(F.abs(_col(c)) * 100).cast("decimal(28,0)") for c in (profit, revenue)]
    whole = F.when(whole != 0, whole)
    hundredths = F.call_function("div", part * 20_000 + whole, whole * 2)
    signed = F.when((_col(profit) < 0) != (_col(revenue) < 0), -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def score_sum(*scores: ColumnOrName) -> Column:
    """Sum of the per-dimension scores."""
    total = _col(scores[0])
    for s in scores[1:]:
        total = total + _col(s)
    return total


def segment_label(score: ColumnOrName, bands=RFM_SEGMENT_BANDS, default: str = RFM_DEFAULT_SEGMENT) -> Column:
    """Label of the first band whose minimum the score reaches, else ``default``."""
    s = _col(score)
    expr = None
    for minimum, label in bands:
        expr = F.when(s >= minimum, label) if expr is None else expr.when(s >= minimum, label)
    return expr.otherwise(default)
