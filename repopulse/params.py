"""Default parameters of the scoring jobs.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

# Point in time the evidence is judged at (UTC).
DEFAULT_AS_OF = "2024-06-30 23:59:59"
DEFAULT_AS_OF_DATE = "2024-06-30"
# The earlier run that score changes are measured against (UTC).
PREVIOUS_AS_OF = "2024-03-31 23:59:59"

# Windows and caps of the evidence collectors.
RECENT_DOWNLOAD_DAYS = 90
QUESTION_WINDOW_DAYS = 90
SEARCH_HIT_CAP = 100
ACTIVE_PUSH_DAYS = 1460
TOPK_KEYWORDS = 5

# Governance words looked for, as whole lower-case tokens, in a README.
GOVERNANCE_KEYWORDS = ("governance", "council", "steering", "maintainers", "vote", "charter", "committee")

# Words left out of keyword candidates.
STOP_WORDS = ("the", "and", "to", "of", "a", "in", "is", "for", "with", "this", "you", "we", "can", "on")

# Scanner checks that get their own entry in a pivoted report.
SCORECARD_CHECKS = (
    "Binary-Artifacts",
    "Branch-Protection",
    "CI-Tests",
    "Code-Review",
    "Dangerous-Workflow",
    "Maintained",
    "Pinned-Dependencies",
    "Security-Policy",
    "Signed-Releases",
    "Token-Permissions",
    "Vulnerabilities",
)

# Popularity weights per download tier, in the order the terms are summed:
# contributions, subscribers, dependent_repos, stargazers, dependents, forks, downloads.
POPULARITY_WEIGHTS_RECENT = (15, 5, 40, 10, 15, 5, 10)
POPULARITY_WEIGHTS_TOTAL = (15, 10, 40, 10, 15, 5, 5)
POPULARITY_WEIGHTS_NONE = (15, 5, 40, 15, 20, 5)

# Release-type weights: count (major, minor, patch) / 8, meantime numerators, yearly divisors.
RELEASE_COUNT_WEIGHTS = (5, 2, 1)
RELEASE_MEANTIME_WEIGHTS = (6, 4, 2)
RELEASE_YEAR_DIVISORS = (1, 3, 18)

# Share of commits the leading contributors must stay under (percent).
CONCENTRATION_PERCENT = 55

# Share of a repository's commits with which one person carries it alone.
SOLE_MAINTAINER_PERCENT = 55
