"""shoplens: e-commerce and clickstream analytics on Apache Spark.

The library turns a web shop's raw feeds (visits, page hits, orders, order
lines, refunds and products) into marketing, sales, experiment and funnel
reports.  Every report is a plain function from DataFrames to a lazy
DataFrame built from Spark's own expressions, so Catalyst plans it and the
work is spread over the cluster.

Packages:

- ``shoplens.functions``: shared column expressions (channels, periods,
  safe ratios, time bounds).
- ``shoplens.sources``: entity schemas, validated readers, the load jobs
  with quarantine, clustered table layout and order upserts.
- ``shoplens.operators``: the reports themselves, grouped by subject.
- ``shoplens.plans``: ready-made jobs that read a folder of feeds and run a
  report with its standard parameters, plus the nightly reporting batch.
- ``shoplens.streaming``: Structured Streaming versions of the live reports.
"""

__version__ = "0.1.0"
