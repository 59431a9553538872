"""Column expressions for paid messages: currencies, price tiers and yen conversion."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the currency symbols displayed by the platform to three-letter currency codes.
CURRENCY_SYMBOLS = {
    "$": "USD",
    "£": "GBP",
    "¥": "JPY",
    "₩": "KRW",
    "₪": "ILS",
    "€": "EUR",
    "₱": "PHP",
    "₹": "INR",
    "A$": "AUD",
    "CA$": "CAD",
    "HK$": "HKD",
    "MX$": "MXN",
    "NT$": "TWD",
    "NZ$": "NZD",
    "R$": "BRL",
}


class Tier(NamedTuple):
    """A price tier for paid messages."""

    significance: int
    color: str
    header_code: str
    impact: int
    lowest_yen: int
    longest_message: int


# The platform's seven price tiers and its maximum payment amount.
TIERS = (
    Tier(1, "blue", "4279592384", 1, 100, 0),
    Tier(2, "lightblue", "4278237396", 2, 200, 50),
    Tier(3, "green", "4278239141", 5, 500, 150),
    Tier(4, "yellow", "4294947584", 10, 1000, 200),
    Tier(5, "orange", "4293284096", 20, 2000, 225),
    Tier(6, "magenta", "4290910299", 50, 5000, 250),
    Tier(7, "red", "4291821568", 100, 10000, 350),
)
MAX_AMOUNT_YEN = 50000

_BIGINT_LIMIT = 2.0**63


def currency_code(currency: Column) -> Column:
    """Map a currency symbol to its code, leaving other values unchanged."""
    return F.coalesce(_map_lookup(currency, CURRENCY_SYMBOLS), currency)


def header_to_significance(header_code: Column) -> Column:
    """Map a header color code to its tier's significance, or null if the code is unknown."""
    significance_by_code = {tier.header_code: tier.significance for tier in TIERS}
    return _map_lookup(header_code, significance_by_code).cast("tinyint")


def get_tier_field(significance: Column, field: str) -> Column:
    """Look up a ``Tier`` field by significance, or return null if no tier matches."""
    return _map_lookup(
        significance, {tier.significance: getattr(tier, field) for tier in TIERS}
    )


def is_finite(amount: Column) -> Column:
    """Check that an amount is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(amount) < float("inf")


def to_yen(amount: Column, rate: Column) -> Column:
    """Convert an amount to yen, rounding half to even. Return null if the result does not fit in a bigint."""
    yen = F.rint(amount.cast("double") * rate)
    return F.when((yen >= -_BIGINT_LIMIT) & (yen < _BIGINT_LIMIT), yen).cast("bigint")


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)
