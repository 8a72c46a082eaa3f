"""Column expressions shared by the jobs: calendar, money and JSON helpers."""

from covermark.functions.dates import (
    as_timestamp,
    days_in_year,
    local_time,
    midnights_crossed,
    month_label,
    month_start,
    quarter_end,
)
from covermark.functions.money import MONEY, money, prorate
from covermark.functions.breakdown import parse_endorsements

__all__ = [
    "MONEY",
    "as_timestamp",
    "days_in_year",
    "local_time",
    "midnights_crossed",
    "money",
    "month_label",
    "month_start",
    "parse_endorsements",
    "prorate",
    "quarter_end",
]
