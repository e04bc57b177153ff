"""tally: Spark-native validation and reporting for delimited tally data.

The package reads delimited text against a declared schema, quarantines
malformed records with their raw text, publishes Parquet tables while
archiving earlier versions, and reports on identity-card enrolment tallies.
Every operator is a lazy DataFrame transformation built from Spark's own
expressions; only sinks and jobs trigger actions.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
