"""Names and bands shared by the marts and reports.

All labels are plain strings so that callers can override them; the defaults
below are the ones the dashboard and reports use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM segments by the sum of the three quartile scores (3..12): bounds are inclusive upper limits.
SEGMENTS = (("at_risk", 4), ("regular", 7), ("potential", 10), ("high_value", 12))

# Age bands: a band holds ages below its limit; NULL age is "unknown", anything else "45_plus".
AGE_BANDS = (("under_18", 18), ("18_24", 25), ("25_34", 35), ("35_44", 45))
AGE_UNKNOWN = "unknown"
AGE_TOP = "45_plus"

# Sales channel codes and their names; any other code has no name.
CHANNEL_NAMES = {1: "online", 2: "store"}

# Audience parts: club membership, then fashion-news subscription, joined by "/".
MEMBER, NON_MEMBER = "member", "non_member"
SUBSCRIBED, UNSUBSCRIBED = "subscribed", "unsubscribed"
MEMBER_STATUS = "ACTIVE"


def segment_of(score_sum: Column) -> Column:
    """Segment label for a score sum; NULL when the sum is NULL or out of range."""
    expr = None
    for label, upper in SEGMENTS:
        cond = score_sum <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(score_sum >= 3, expr)


def age_group_of(age: Column) -> Column:
    """Age band of a cleaned age; comparisons with NULL fall through to "unknown"."""
    expr = None
    for label, upper in AGE_BANDS:
        cond = age < upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(age.isNull(), AGE_UNKNOWN).otherwise(AGE_TOP)


def member_of(club_member_status: Column) -> Column:
    """'member' only for the exact status text 'ACTIVE'; NULL and variants are not."""
    return F.when(club_member_status == MEMBER_STATUS, MEMBER).otherwise(NON_MEMBER)


def subscribed_of(fn: Column) -> Column:
    return F.when(fn == 1, SUBSCRIBED).otherwise(UNSUBSCRIBED)


def audience_of(club_member_status: Column, fn: Column) -> Column:
    return F.concat(member_of(club_member_status), F.lit("/"), subscribed_of(fn))


def channel_name_of(channel: Column, names: dict[int, str] | None = None) -> Column:
    expr = None
    for code, name in (names or CHANNEL_NAMES).items():
        cond = channel == code
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
