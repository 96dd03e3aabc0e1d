"""flatlog: turns logged API requests and responses into flat, typed,
de-duplicated, date-partitioned tables with Spark DataFrames.

Subpackages:

* ``functions``  column functions (JSON typing, keys, dates, text)
* ``operators``  DataFrame operators (routing, nested data, table steps, masking)
* ``sources``    staged logs, raw gateway records, partitioned sinks, catalog
* ``plans``      service definitions, daily jobs, backfills and reports
* ``streaming``  continuous versions of the base and entity tables
"""

__version__ = "0.1.0"
