"""tollgate: data governance and data quality jobs on Spark DataFrames.

Row policies, column masks, membership and privilege audits, schema-guarded
CSV ingestion, expectation suites with a run history, and shared-table reads,
all expressed with the DataFrame and Spark SQL APIs so that Catalyst plans
them and the work scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
