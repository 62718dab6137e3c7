"""Demand forecasting and purchase planning as Spark jobs.

From raw daily sales reports, a product master and a supplier quote log, the
library builds a clean daily demand table, time-series features, quantile
demand models, a recursive daily forecast, weekly demand with safety stock,
and a least-cost purchase plan under minimum order quantities and a shared
warehouse limit.  Cost, service, accuracy and diagnostic reports come back as
DataFrames.

Layout:

* ``restock.sources``   -- typed table readers, input cleaning and upserts
* ``restock.functions`` -- column expressions and distributed statistics
* ``restock.operators`` -- DataFrame-to-DataFrame building blocks
* ``restock.streaming`` -- incremental ingestion with Structured Streaming
* ``restock.plans``     -- end-to-end jobs over a folder of input tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
