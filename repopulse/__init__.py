"""repopulse: project-health analytics for software repositories on Apache Spark.

Raw API pages of pull requests, issues, reviews, comments and releases are
parsed, validated, normalized, classified and merged into stored tables; the
metrics (backlog, churn, merge and close rates, response times, engagement,
release timelines) are computed from those tables for any look-back window and
any number of repositories at once. Every public function takes DataFrames and
returns a lazy DataFrame keyed by ``repo``.
"""

__version__ = "0.1.0"
