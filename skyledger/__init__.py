"""skyledger: an aircraft utilization and reliability warehouse on Spark.

Loads flight-operations and maintenance extracts into a star schema and a
pre-aggregated snowflake schema, keeps daily and monthly summaries current
(in full, incrementally or from a stream), computes fleet KPIs at any grain
and measures data quality, all as DataFrame jobs.
"""

__version__ = "0.1.0"
