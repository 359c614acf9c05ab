"""Display expressions: the green-yellow-red ramp, gauge and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Colour used when a station has no value.
NO_VALUE_COLOR = "#808080"
# Display range used when a metric has no scale.
DEFAULT_SCALE = (0.0, 100.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_color(value, lo, hi) -> Column:
    """Linear ramp green (#008000) -> yellow (#ffff00) -> red (#ff0000).

    ``t = (value - lo) / (hi - lo)`` is clamped to [0, 1].  In the lower half
    red rises 0..255 and green 128..255; in the upper half green falls to 0.
    Channels round half up.  A NULL value gives gray.
    """
    v = _col(value).cast("double")
    t = F.try_divide(v - _col(lo), _col(hi) - _col(lo))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    lower = t <= F.lit(0.5)
    s_low = t * 2.0
    s_high = t * 2.0 - 1.0
    red = F.when(lower, s_low * 255.0).otherwise(F.lit(255.0))
    green = F.when(lower, F.lit(128.0) + s_low * 127.0).otherwise((F.lit(1.0) - s_high) * 255.0)
    r = F.round(red, 0).cast("int")
    g = F.round(green, 0).cast("int")
    return F.when(v.isNull() | t.isNull(), F.lit(NO_VALUE_COLOR)).otherwise(
        F.lower(F.format_string("#%02x%02x%02x", r, g, F.lit(0))))


def scale_bounds(scale_min, scale_max) -> tuple[Column, Column]:
    """A metric's display range, defaulting to [0, 100] when unset."""
    return (F.coalesce(_col(scale_min), F.lit(DEFAULT_SCALE[0])),
            F.coalesce(_col(scale_max), F.lit(DEFAULT_SCALE[1])))


def gauge_position(sentiment) -> Column:
    """Position 0..100 of a sentiment in [-1, 1] on the news gauge."""
    return (_col(sentiment).cast("double") + 1.0) * 50.0


def display_journal(journal) -> Column:
    """Journal code as shown to readers: underscores become spaces."""
    return F.replace(_col(journal), F.lit("_"), F.lit(" "))


def display_date(day) -> Column:
    """A date shown as ``yyyy/MM/dd``."""
    return F.date_format(_col(day), "yyyy/MM/dd")
