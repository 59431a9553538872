"""Column expressions for membership badges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_MEMBER = "non-member"
# The collector was not recording badges at the time.
UNKNOWN = "unknown"


def is_membership_known(membership: Column) -> Column:
    """Check whether badges were being recorded."""
    return ~membership.eqNullSafe(UNKNOWN)


def has_badge(membership: Column) -> Column:
    """Check whether the author is a known member. Null input means a badge whose level could not be parsed."""
    return is_membership_known(membership) & ~membership.eqNullSafe(NON_MEMBER)


def is_member(membership: Column) -> Column:
    """Return true for members, false for non-members, and null where badges were not recorded."""
    return F.when(is_membership_known(membership), has_badge(membership))
