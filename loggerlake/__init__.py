"""loggerlake: Spark jobs for hydrological logger archives.

Raw exports from rain gauges, pressure transducers, soil probes and water
level loggers are parsed into one long table of readings, merged into a
continuous archive under per-source duplicate rules, and checked for gaps,
implausible values and field-log irregularities.

Layout:

* ``functions`` – column expressions (time parsing, numeric guards, labels).
* ``sources``   – table loading, export file matching, logger dialects,
  workbook reading, archive storage and CSV export.
* ``operators`` – DataFrame -> DataFrame building blocks (merge, counters,
  quality checks, hydrological aggregates, station lookups).
* ``plans``     – end-to-end jobs taking ``(spark, root)`` where ``root`` is
  the folder holding the input tables.
* ``streaming`` – Structured Streaming ingest and live views.
"""

__all__ = ["schema"]
