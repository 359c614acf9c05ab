"""Column expressions shared by the jobs; all run inside the JVM."""

from urbanmetrics.functions.colour import gauge_position, scale_color, display_journal, display_date
from urbanmetrics.functions.dates import (
    date_from_parts, day_spine, file_stamp, last_sunday, observation_day, stamp_date,
    trailing_window,
)
from urbanmetrics.functions.measures import code_text, hourly_mean, round_measure, HOUR_COLUMNS
from urbanmetrics.functions.links import link_date, polarity

__all__ = [
    "HOUR_COLUMNS", "code_text", "date_from_parts", "day_spine", "display_date", "display_journal",
    "file_stamp", "gauge_position", "hourly_mean", "last_sunday", "link_date",
    "observation_day", "polarity", "round_measure", "scale_color", "stamp_date", "trailing_window",
]
