"""tessera: ad-click, tagging, period and matrix analytics on Spark DataFrames.

The package is organised by layer:

* ``functions`` -- column-expression rules (click-line fields, date rules, tag
  rules). They build Catalyst expressions only, so everything stays inside
  whole-stage codegen.
* ``sources`` -- readers and writers: the click log (batch and stream), text
  feature files, JDBC, and catalog tables partitioned by day.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: parsing,
  blacklist joins, sliding windows, top-k, period matching, matrices, stats.
* ``plans`` -- complete jobs over a folder of tables, one function per report,
  each taking ``(spark, data_dir)``.
* ``streaming`` -- the real-time click job on Structured Streaming.
"""

__version__ = "0.1.0"
