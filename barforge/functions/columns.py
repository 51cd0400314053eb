"""Scalar and window column helpers.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barforge.spec import UNIT_SECONDS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Ratio that is NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def finite(c: ColumnOrName) -> Column:
    """True when ``c`` is a non-NULL, non-NaN, finite number.

    ``x - x`` is 0 exactly for finite values, NaN for NaN and infinities and
    NULL for NULL, so one comparison covers all cases and keeps wide
    filters small enough for whole-stage code generation.
    """
    x = _col(c).cast("double")
    return F.coalesce((x - x) == F.lit(0.0), F.lit(False))


def finite_or_null(c: ColumnOrName) -> Column:
    """``c`` with NaN and infinities replaced by NULL."""
    x = _col(c)
    return F.when(finite(x), x)


def all_finite(columns: Iterable[str]) -> Column:
    """True when every listed column is non-NULL and finite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & finite(c)
    return cond


def interval_seconds(interval: ColumnOrName = "interval_name") -> Column:
    """Bar length in seconds for an interval name: a number and s, m, h, d or w, such as '15m' or '1d'.

    Any other name is an error, so that no series is lost without notice.
    """
    name = _col(interval)
    unit = F.regexp_extract(name, r"^[1-9][0-9]*([smhdw])$", 1)
    seconds = F.element_at(F.create_map(*[F.lit(x) for pair in UNIT_SECONDS.items() for x in pair]), unit)
    number = F.regexp_extract(name, r"^([0-9]+)", 1).cast("bigint")
    unreadable = F.raise_error(F.concat(F.lit("unreadable interval name: "), name)).cast("bigint")
    return F.when(name.isNull(), F.lit(None).cast("bigint")).when(unit == "", unreadable).otherwise(number * seconds)


def roll(agg: Callable[[Column], Column], x: ColumnOrName, n: int, window: WindowSpec,
         position: ColumnOrName | None = None) -> Column:
    """Aggregate of ``x`` over the current and ``n - 1`` previous rows.

    NULL unless all ``n`` rows exist and carry a non-NULL ``x``, which is the
    rule of a full-window rolling statistic. ``window`` must be ordered.
    For an ``x`` that is never NULL, pass the row's 0-based ``position`` in
    its series: the window is then full exactly when ``position >= n - 1``,
    which saves a second windowed count.
    """
    frame = window.rowsBetween(1 - n, 0)
    xc = _col(x)
    if position is not None:
        return F.when(_col(position) >= n - 1, agg(xc).over(frame))
    return F.when(F.count(xc).over(frame) == n, agg(xc).over(frame))
