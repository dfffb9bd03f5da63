"""changelens: activity statistics over wiki change streams, on Spark.

Raw page-creation and recent-change feeds are normalized into one canonical
event table; from it the library computes edit, new-page and revert counts
with percentage shares and top-five user and page leaderboards, by language,
by author kind and over trailing hours, weeks, months and years. The same
DataFrame functions serve batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
