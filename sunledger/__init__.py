"""sunledger: electricity demand and solar generation analytics on Spark.

From 5-minute meter readings the library builds half-hourly to monthly rollups with
year-to-date energy, calendar and time-of-day dimensions, daily peaks, the balance
between demand and solar supply, year-over-year change, cost and CO2 estimates, a
monthly executive report, area-level views, arrival and completeness monitoring,
streaming maintenance of the rollups, and declared data-quality checks.

Layout:

* ``sources``   - explicit schemas, readers for the raw tables, publishing sinks.
* ``functions`` - ``Column`` helpers: date and time parts, labels, exact rounding.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, one module per topic.
* ``plans``     - end-to-end jobs that read a folder of tables and return a product.
* ``streaming`` - Structured Streaming jobs over the arriving readings.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
