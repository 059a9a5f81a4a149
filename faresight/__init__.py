"""faresight: taxi-trip ELT and analytics on Spark.

Loads raw trip feeds, conforms and deduplicates them, builds a star schema
with monthly revenue reports, keeps stored tables current through appends,
upserts and window rewrites, and checks data quality -- all as DataFrame
jobs that Catalyst plans and the cluster executes.
"""

__version__ = "0.1.0"
