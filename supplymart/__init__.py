"""supplymart: a Spark-native load and reporting engine for supply-chain data.

It reads product, warehouse, order, delivery and stock-movement tables, cleans
them, builds a star schema of three fact tables (orders, deliveries, stock
movements) and stores, publishes and audits the results through Spark's file,
catalog and JDBC writers.  Every step is a ``DataFrame -> DataFrame`` function,
so Catalyst plans the whole job and the work spreads over the cluster.

Run the nightly refresh with ``python -m supplymart refresh --help``; every
report is a job of ``(spark, source_dir)`` in :mod:`supplymart.plans`.
"""

__all__ = ["schemas"]
