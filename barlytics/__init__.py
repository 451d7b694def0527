"""barlytics: daily equity price analytics on Spark.

The library turns raw price feeds (YAML snapshot files and per-ticker CSV
files) into one long table of daily bars and computes reports over it:
returns, volatility, sector roll-ups, return correlation, monthly movers and
market breadth.  Every operator is a ``DataFrame -> DataFrame`` function, so
reports compose and Catalyst plans them as one job.

Subpackages:

* ``sources``   - scans, parsers and sinks (YAML, CSV, report files, JDBC)
* ``functions`` - column expressions shared by operators (symbol keys, labels)
* ``operators`` - the analytics, grouped by topic
* ``plans``     - whole jobs over a folder of tables (one function per report)
* ``streaming`` - incremental versions of the dashboard queries
"""

__version__ = "0.1.0"
