"""Column expressions shared by the models and reports."""

from martlake.functions.expressions import (
    all_not_null,
    calendar_days,
    category_or_unknown,
    half_open_day_window,
    line_total,
    month_label,
    round_half_away_to_long,
    sunday_week_of_year,
)

__all__ = [
    "all_not_null",
    "calendar_days",
    "category_or_unknown",
    "half_open_day_window",
    "line_total",
    "month_label",
    "round_half_away_to_long",
    "sunday_week_of_year",
]
