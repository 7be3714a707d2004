"""curbside: food-truck fleet and point-of-sale analytics on Apache Spark.

The package is a set of functions that take and return Spark DataFrames:

* ``sources``   - declared raw schemas, typed loads, table access, file listings
* ``functions`` - column-level helpers (unit conversions, time buckets, text rules)
* ``operators`` - reusable relational building blocks (as-of join, gap filling,
  histograms, sampling, versioned snapshots, keyed updates)
* ``plans``     - the analytics jobs: order lines, weather, shift sales, usage logs,
  data quality, masking, truck table changes, forecasting, features, churn models
  and model monitoring
* ``streaming`` - incremental refresh jobs built on Structured Streaming
"""

__version__ = "0.1.0"
