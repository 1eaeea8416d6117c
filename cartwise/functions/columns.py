"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shopper key: membership number, cardholder number, membership creation date.
SHOPPER = ("member", "card", "created")

# Affinities are summed as integer multiples of this unit so that equal sums
# tie exactly, whatever the summation order.
WEIGHT_UNITS = 1e12


def lit_date(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def short_code_ok(c: Column) -> Column:
    """True when a code is not null and its decimal text has at most two characters."""
    return c.isNotNull() & (F.length(c.cast("string")) <= 2)


def subcat_code(category: Column, subcategory: Column) -> Column:
    """(4, 30) -> '0430'.  Null unless both codes pass :func:`short_code_ok`."""
    code = F.concat(
        F.lpad(category.cast("string"), 2, "0"),
        F.lpad(subcategory.cast("string"), 2, "0"),
    )
    return F.when(short_code_ok(category) & short_code_ok(subcategory), code)


def code_category(code: Column) -> Column:
    """'0430' -> 4."""
    return F.substring(code, 1, 2).try_cast("int")


def code_subcategory(code: Column) -> Column:
    """'0430' -> 30."""
    return F.substring(code, 3, 2).try_cast("int")


def code_prefix(code: Column) -> Column:
    """The category part of a code as text: '0430' -> '04'."""
    return F.substring(code, 1, 2)


def decay_weight(sale_date: Column, as_of: dt.date, tau_days: float) -> Column:
    """exp(-days / tau); tau is a time constant, not a half-life."""
    days = F.datediff(lit_date(as_of), sale_date).cast("double")
    return F.exp(-days / F.lit(float(tau_days)))


def weight_units(weight: Column) -> Column:
    """A weight as a whole number of 1e-12 units, for exact sums."""
    return F.round(weight * F.lit(WEIGHT_UNITS)).cast("bigint")


def from_units(units: Column) -> Column:
    return units.cast("double") / F.lit(WEIGHT_UNITS)


def home_club(preferred: Column, assigned: Column, issuing: Column) -> Column:
    """The first non-null of the card's preferred club and the membership's clubs."""
    return F.coalesce(preferred, assigned, issuing)


def encode_shopper_key(member: Column, card: Column, created: Column) -> Column:
    """member_card_YYYY-MM-DD, with an empty date part when created is null."""
    return F.concat(
        member.cast("string"), F.lit("_"),
        card.cast("string"), F.lit("_"),
        F.coalesce(F.date_format(created, "yyyy-MM-dd"), F.lit("")),
    )


def decode_shopper_key(key: Column) -> tuple[Column, Column, Column]:
    """Split a key at its first two underscores back into typed parts."""
    parts = F.split(key, "_", 3)
    created = F.nullif(parts.getItem(2), F.lit(""))
    return (
        parts.getItem(0).try_cast("bigint"),
        parts.getItem(1).try_cast("int"),
        created.try_cast("date"),
    )
