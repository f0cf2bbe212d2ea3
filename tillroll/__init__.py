"""tillroll: retail analytics on Spark.

Reports, integrity rules, order-line maintenance (batch and streaming), table
layouts and dataset generation over a multi-store retail schema, expressed
with the DataFrame API, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
