"""Sales-by-temperature analytics on Spark.

The package joins daily store sales to weather-station readings, assigns each
sales day the temperature band of its location's daily mean temperature, and
reports mean sales per band for every location and department, with a location
subtotal labelled ``ALL``.  Everything is expressed as DataFrame / Spark SQL
transformations so that Catalyst plans it and executors run it.

Layout:

* ``functions``  column expressions (date keys, location keys, kelvin to
  Fahrenheit, temperature bands, text folding, validity checks)
* ``sources``    readers with declared schemas (Parquet, JDBC, report CSV)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole queries over a folder of source tables
* ``sinks``      report writers, upserts and table publication
* ``streaming``  Structured Streaming ingestion and report maintenance
"""

from tempbands.functions.bands import DEFAULT_BANDS, Bands

__all__ = ["Bands", "DEFAULT_BANDS"]
