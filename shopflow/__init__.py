"""shopflow: retail analytics on Spark.

The package turns four raw retail feeds (customers, products, orders and order
lines) into a layered set of tables:

* bronze: the feeds stored unchanged;
* silver: validated and enriched rows, with named quality rules counted,
  enforced or used to drop rows;
* gold: business marts for customer lifetime value, product performance,
  daily sales and category performance;

plus reports over the marts, data-quality and reconciliation checks,
repeatable synthetic data generation, clustered table layouts and an
incremental (Structured Streaming) path for newly landed files.

Sub-packages:

``functions``  column expressions (buckets, calendar keys, amounts, draws)
``operators``  DataFrame -> DataFrame transforms (silver, gold, quality, ...)
``sources``    feed schemas, readers, views and table sinks
``plans``      jobs that read feeds, run transforms and store tables
``streaming``  file-stream versions of the silver jobs
"""

__version__ = "0.1.0"
