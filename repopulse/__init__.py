"""repopulse: project-health scoring of open-source repositories on Apache Spark.

Every job is a lazy DataFrame plan over landed evidence tables (catalog, releases,
download logs, community activity, scanner reports, repository files and raw
registry pages).  Component scores (security, license, popularity, community,
versioning) are combined into one 0-100 health score per repository, each with a
JSON explanation carrying population z-scores.
"""

__version__ = "0.1.0"
