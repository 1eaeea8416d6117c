"""Run parameters.

Every date window of a run derives from one run date ``R``; bounds are
inclusive.  Business lists are plain tuples here so a caller can replace any
of them with ``dataclasses.replace``.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def shift_years(day: dt.date, years: int) -> dt.date:
    """Move a date by whole years, clamping 29 February to the month's end."""
    year = day.year + years
    last = calendar.monthrange(year, day.month)[1]
    return day.replace(year=year, day=min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def previous_month_start(day: dt.date) -> dt.date:
    first = day.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


# Recorded store subcategories that are not merchandise.
NON_MERCHANDISE_SUBCATEGORIES = (91, 97)

# Clubs that fulfil online orders; online lines are credited to each of them.
FULFILMENT_CLUBS = (9001, 9002)

# Categories whose items are recommendable at a club without stock on hand.
STOCK_EXEMPT_CATEGORIES = (79, 76, 72, 77, 93, 84, 56, 48, 85, 97, 91, 27, 88)

# Membership statuses that count as active.
ACTIVE_STATUSES = ("A", "E", "P")

# Stock statuses under which an item may be recommended.
SELLABLE_STOCK_STATUSES = ("A", "S", "C", "O")

# Categories (first two characters of a code) that may be neither anchor nor target.
EXCLUDED_CATEGORIES = ("35", "73", "81", "82", "84", "87")

# Subcategory codes that may not act as anchors but stay recommendable.
EXCLUDED_ANCHORS = (
    "5612", "3898", "4811", "9420", "4030", "5832", "0490",
    "0132", "0470", "9410", "0445", "5630", "0460", "0467",
)

# The pet category and the only codes of it that take part in scoring.
RESTRICTED_CATEGORY = "08"
RESTRICTED_ALLOWED = ("0810", "0812", "0850", "0815", "0822", "0855", "0820")

# Dog and cat codes for the optional cross-group block.
DOG_CODES = ("0810", "0812", "0850")
CAT_CODES = ("0815", "0822", "0855", "0820")

# Categories whose codes are damped by default, and the scope's excluded category.
DAMPED_CATEGORIES = ("03",)
OUT_OF_SCOPE_CATEGORIES = ("25",)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one scoring run.  Only ``run_date`` is required."""

    run_date: dt.date = dt.date(2026, 7, 2)
    catalog_ds: dt.date = dt.date(2026, 6, 30)
    stock_ds: dt.date = dt.date(2026, 6, 30)
    similarity_ds: dt.date = dt.date(2026, 6, 28)
    similarity_region: str = "all"
    similarity_member_type: str = "all"
    similarity_weights: str = "1&1"
    tau_days: float = 180.0
    n_quantiles: int = 10
    member_threshold: float = 1e-12
    cardholder_threshold: float = 1e-3
    damping: float = 0.5
    reminder_bonus: float = 0.2
    score_ceiling: float = 0.3
    shortlist_size: int = 100
    per_category_cap: int = 3
    feed_length: int = 30
    neighbours_k: int = 1
    blocked_item_modulus: int = 50
    non_merchandise: tuple = NON_MERCHANDISE_SUBCATEGORIES
    fulfilment_clubs: tuple = FULFILMENT_CLUBS
    stock_exempt_categories: tuple = STOCK_EXEMPT_CATEGORIES
    active_statuses: tuple = ACTIVE_STATUSES
    sellable_statuses: tuple = SELLABLE_STOCK_STATUSES
    excluded_categories: tuple = EXCLUDED_CATEGORIES
    excluded_anchors: tuple = EXCLUDED_ANCHORS
    restricted_category: str = RESTRICTED_CATEGORY
    restricted_allowed: tuple = RESTRICTED_ALLOWED
    damped_categories: tuple = DAMPED_CATEGORIES
    out_of_scope_categories: tuple = OUT_OF_SCOPE_CATEGORIES
    dog_codes: tuple = DOG_CODES
    cat_codes: tuple = CAT_CODES
    block_cross_group: bool = False
    # Largest side table, in rows, that the jobs will broadcast.
    broadcast_row_limit: int = 2_000_000

    @property
    def as_of(self) -> dt.date:
        """Decay origin: the last day of sales that counts."""
        return self.run_date - dt.timedelta(days=1)

    @property
    def train_start(self) -> dt.date:
        return shift_years(self.run_date, -1)

    @property
    def obsolete_cutoff(self) -> dt.date:
        return self.run_date - dt.timedelta(days=3)

    @property
    def target_month(self) -> int:
        return (self.run_date + dt.timedelta(days=7)).month

    @property
    def reminder_start(self) -> dt.date:
        return self.train_start - dt.timedelta(days=30)

    @property
    def same_period(self) -> tuple[dt.date, dt.date]:
        """The as_of month two years back, or one year back when the target month wraps into January."""
        years = 1 if self.target_month == 1 and self.as_of.month == 12 else 2
        first = shift_years(month_start(self.as_of), -years)
        last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
        return first, last

    @property
    def reminder_windows(self) -> tuple[tuple[dt.date, dt.date], ...]:
        return (self.reminder_start, self.as_of), self.same_period

    @property
    def season_window(self) -> tuple[dt.date, dt.date]:
        """The 360 days up to the first of the month before the run date."""
        end = previous_month_start(self.run_date)
        return end - dt.timedelta(days=360), end

    @property
    def item_season_month(self) -> dt.date:
        """First of the target month, one year earlier."""
        return shift_years(month_start(self.run_date + dt.timedelta(days=7)), -1)
