"""starling: a Spark-native toolkit that turns raw border-arrival extracts and their
companion sources (city temperatures, city demographics, airfields and a code-label
format file) into a checked star-schema warehouse, and answers questions over it.

Layers:

* ``functions``  - Column -> Column building blocks (missing-value tests, title case,
  coordinates, day numbers, safe numeric casts).
* ``sources``    - readers and writers: raw tables, typed conforming, CSV with null
  tokens, the code-label catalog, binary statistical files, Parquet/CSV sinks.
* ``operators``  - generic DataFrame -> DataFrame operators: profiling, the generic
  cleaner, stable surrogate ids, size-checked lookup joins, top-n per group, checks.
* ``plans``      - the warehouse jobs: cleaners per source, seven dimensions, the
  arrivals fact, quality reports, analyses, full and monthly loads.
* ``streaming``  - Structured Streaming jobs over arrival files as they land.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
