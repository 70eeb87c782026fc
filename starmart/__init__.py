"""starmart: a PySpark library that turns messy retail sales sources into a
typed, key-checked star schema and answers business questions over it.

Layers, from the bottom up:

* ``starmart.functions``  -- Column -> Column cleaning and typing expressions.
* ``starmart.operators``  -- DataFrame -> DataFrame building blocks (filters,
  deduplication, global ordering, shares, top-k, sketches).
* ``starmart.sources``    -- readers and writers for the raw sources.
* ``starmart.plans``      -- load jobs, the star schema, integrity checks,
  reports and the versioned warehouse build.
* ``starmart.streaming``  -- incremental (Structured Streaming) versions of
  the loads and reports.
* ``starmart.jobs``       -- one function per named job, each taking
  ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
