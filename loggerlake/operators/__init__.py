"""DataFrame -> DataFrame building blocks: merge rules, ordered-series helpers, hydrology, quality checks, counters, station lookups."""
