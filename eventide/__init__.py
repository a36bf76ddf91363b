"""eventide: event analytics on Spark.

Batch and streaming jobs for a shop's event logs: hot items and URLs, page
views and unique visitors, marketing and ad statistics, click-fraud and
login-failure detection, order timeouts, payment reconciliation, word
counts, change streams and user-defined functions, with file, topic, JDBC
and catalog I/O.  Every job is a plain function from DataFrames to a
DataFrame built on Spark SQL expressions, so Catalyst plans it and the
work scales out with the cluster.
"""

__all__ = ["session", "schemas"]
