"""Thresholds and vocabularies of the fairness audit, in one frozen object.

Every operator takes an optional ``AuditConfig`` so that the same audit can be
run with other cut-offs without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# The six complaint categories, in the order the resolution matrix shows them.
CATEGORIES: tuple[str, ...] = (
    "pothole",
    "streetlight",
    "garbage",
    "water_leak",
    "noise",
    "road_damage",
)

# Income bands in display order; any other spelling ranks 0.
BANDS: tuple[str, ...] = ("low", "medium", "high")

# Status spellings: one counts as resolved, two as open; all else is neither.
RESOLVED_STATUS = "resolved"
OPEN_STATUSES: tuple[str, ...] = ("pending", "in_progress")

# The five analysis functions the assistant may call, as recorded in `calls`.
FN_QUERY = "tool_query_complaints"
FN_FAIRNESS = "tool_compute_fairness"
FN_DISPARITY = "tool_get_disparity_report"
FN_RECOMMEND = "tool_get_recommendations"
FN_SUMMARY = "tool_get_summary_stats"
KNOWN_FUNCTIONS: tuple[str, ...] = (FN_QUERY, FN_FAIRNESS, FN_DISPARITY, FN_RECOMMEND, FN_SUMMARY)

# Tokens a CSV export uses for a missing value.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "<NA>", "#N/A", "#NA",
)


@dataclass(frozen=True)
class AuditConfig:
    """Cut-offs used by the scores, rules and alerts."""

    disadvantaged_ratio: float = 1.3      # neighborhood mean / city mean above this is flagged
    long_wait_days: float = 14.0          # "long wait" is strictly more days than this
    low_band: str = "low"                 # numerator band of the disparity ratio
    high_band: str = "high"               # denominator band of the disparity ratio
    slow_category_factor: float = 1.5     # category review fires above factor * rounded city mean
    recommendations_kept: int = 5         # recommendation list is cut to this many
    alert_ratio: float = 2.0              # equity alert when the rounded ratio is above this
    poor_below: float = 40.0              # tier cut: poor below this score
    watch_below: float = 70.0             # tier cut: watch below this score
    sample_rows: int = 5                  # sample records per request profile
    response_chars: int = 500             # ledger keeps this many characters of an answer
    categories: tuple[str, ...] = field(default=CATEGORIES)
    bands: tuple[str, ...] = field(default=BANDS)


DEFAULT_CONFIG = AuditConfig()
