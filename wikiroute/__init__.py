"""Spark-native analytics for wiki visit logs.

Raw pipe-delimited log lines become typed view events; the events feed
per-user profiles (first and last view), the visit report, traffic
statistics, sessions, navigation graphs, approximate sketches, state
merges and streaming jobs.  Every step is a DataFrame transformation built
from Spark's own expressions, so Catalyst plans and distributes it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
