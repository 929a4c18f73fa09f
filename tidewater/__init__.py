"""tidewater: trip, shop and event data pipelines written on the Spark DataFrame API.

The package turns raw taxi trip files, a zone lookup, a keyed trip-event topic and
three shop exports into bronze, silver and gold tables, customer marts and landed
event tables, and guards each step with profiles, column checks, freshness rules
and quality gates.

Layout:

* ``sources``   - reading and writing tables: Parquet, CSV, bronze ingest, catalog tables.
* ``functions`` - ``Column`` builders (trip categories, rush hours, rounding, JSON codecs).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, revenue,
  customers, quality checks, incremental merges, numbering, sketches, models).
* ``streaming`` - Structured Streaming jobs over the trip-event topic and arriving files.
* ``plans``     - whole jobs that read a data folder and return a result ``DataFrame``.
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]
