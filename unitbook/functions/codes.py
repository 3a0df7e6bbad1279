"""Registry code values and the column expressions that interpret them.

Order kinds are named from the fund's perspective: in a ``sell`` the investor buys, in a ``surr``
(surrender) the investor redeems, and a ``div`` pays a dividend in units. The predicates expect
flags normalised by :func:`normalise_flag`. A null flag never matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order kinds.
SELL = "sell"
DIVIDEND = "div"
SURRENDER = "surr"

# Investor and order statuses.
APPROVED = "approved"
PENDING = "pending"

# Payment settlement statuses.
HONOURED = "h"
DISHONOURED = "d"
CANCELLED = "c"

# Plan types. A SIP (systematic investment plan) is a monthly savings plan.
SIP_PLAN = 1
LUMP_SUM_PLAN = 2

# CDC change types in the order feed. Unlike flags, these are compared without normalisation.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def normalise_flag(flag: Column | str) -> Column:
    """Lowercase a flag and trim trailing spaces. Leading spaces are significant."""
    return F.lower(F.rtrim(flag))


def is_kind(*kinds: str) -> Column:
    """Return whether an order's kind is one of ``kinds``."""
    return F.col("kind").isin(*kinds)


def is_approved() -> Column:
    """Return whether an order or investor is approved."""
    return F.col("status") == APPROVED


def is_purchase() -> Column:
    """Return whether an order is an approved sell with an honoured payment."""
    return is_approved() & is_kind(SELL) & (F.col("settlement") == HONOURED)


def is_redemption() -> Column:
    """Return whether an order is an approved surrender, regardless of settlement status."""
    return is_approved() & is_kind(SURRENDER)


def is_booked() -> Column:
    """Return whether an order affects the balance: a purchase, redemption or approved dividend."""
    return is_purchase() | (is_approved() & is_kind(DIVIDEND, SURRENDER))


def is_sip() -> Column:
    """Return whether an account is a savings plan."""
    return F.col("plan_type_id") == SIP_PLAN


def signed_units() -> Column:
    """Return an order's units, negated for a surrender."""
    return F.when(is_kind(SURRENDER), -F.col("units")).otherwise(F.col("units"))


def signed_amount() -> Column:
    """Return an order's cash flow into the fund: negative for a surrender, null for a dividend."""
    return F.when(is_kind(SELL), F.col("amount")).when(
        is_kind(SURRENDER), -F.col("amount")
    )


def plan_label() -> Column:
    """Return ``SIP`` for a savings plan and ``NON-SIP`` otherwise, including for unknown plans."""
    return F.when(is_sip(), "SIP").otherwise("NON-SIP")


def strict_plan_label() -> Column:
    """Return ``SIP`` or ``NON SIP`` for the two known plan types, and null otherwise."""
    return F.when(is_sip(), "SIP").when(
        F.col("plan_type_id") == LUMP_SUM_PLAN, "NON SIP"
    )
