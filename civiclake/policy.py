"""Configurable business rules for the Silver and Gold layers."""

from dataclasses import dataclass

from civiclake import vocabulary


@dataclass(frozen=True)
class SilverPolicy:
    """Cleaning and validation settings for the Silver layer.

    Attributes:
        hours_tolerance: warn when reported and elapsed hours differ by more than this.
        outlier_fence_width: IQR multiplier for the lower and upper outlier fences.
        drop_unkeyed_offices: drop offices with a missing id from the directory.
        null_inverted_closing: set the closing time to null if it precedes the creation time.
        phone_country_code: country code to accept and strip from phone numbers.
        unknown_office_id: fallback id for requests with an unmatched office; if unset, they are rejected.
        strict_hours_tolerance: reject when reported and elapsed hours differ by more than this.
        keep_extra_columns: clean columns outside the request schema and keep them in a map keyed by name.
    """

    null_tokens: tuple[str, ...] = vocabulary.NULL_TOKENS
    request_id_pattern: str = vocabulary.REQUEST_ID_PATTERN
    email_pattern: str = vocabulary.EMAIL_PATTERN
    statuses: tuple[str, ...] = vocabulary.STATUSES
    channels: tuple[str, ...] = vocabulary.CHANNELS
    rating_range: tuple[float, float] = vocabulary.RATING_RANGE
    latitude_range: tuple[float, float] = vocabulary.LATITUDE_RANGE
    longitude_range: tuple[float, float] = vocabulary.LONGITUDE_RANGE
    phone_digits: int = vocabulary.PHONE_DIGITS
    office_phone_min_digits: int = vocabulary.OFFICE_PHONE_MIN_DIGITS
    hours_tolerance: float = 24.0
    outlier_fence_width: float = 1.5
    drop_unkeyed_offices: bool = False
    null_inverted_closing: bool = False
    phone_country_code: str | None = None
    unknown_office_id: str | None = None
    strict_hours_tolerance: float | None = None
    keep_extra_columns: bool = False


@dataclass(frozen=True)
class GoldPolicy:
    """Filter, threshold and grouping settings for the Gold service metrics.

    Attributes:
        count_voided: include voided requests in the metrics.
        by_subcategory: include the subcategory in the grain.
        fold_other_statuses: group all statuses outside the four known ones under a single label.
    """

    sla_hours: float = vocabulary.SLA_HOURS
    high_rating: float = vocabulary.HIGH_RATING
    high_priorities: tuple[str, ...] = vocabulary.HIGH_PRIORITIES
    unknown_label: str = vocabulary.UNKNOWN
    count_voided: bool = True
    by_subcategory: bool = False
    fold_other_statuses: bool = False


DEFAULT_SILVER = SilverPolicy()
DEFAULT_GOLD = GoldPolicy()

# Follows the documented cleaning plan: more repairs than the default and stricter duration checks.
DOCUMENTED_SILVER = SilverPolicy(
    drop_unkeyed_offices=True,
    null_inverted_closing=True,
    phone_country_code="51",
    unknown_office_id="OF-UNK",
    strict_hours_tolerance=1.0,
)

# Alternative settings for the undecided reporting rules, for comparison with the default.
ALTERNATIVE_GOLD = GoldPolicy(
    sla_hours=48.0, count_voided=False, by_subcategory=True, fold_other_statuses=True
)
