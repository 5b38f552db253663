"""parklens: park visitation, activity and economic-impact analytics on Apache Spark.

The package is a set of plain DataFrame functions:

* ``functions``  -- Column expressions that turn human-formatted text into typed values.
* ``sources``    -- reading and writing the raw, processed and curated zones, the catalog,
                    the paged activity feed and its REST endpoint.
* ``operators``  -- generic, dataset-agnostic operators (totals, previous-period deltas,
                    peaks, size-checked joins, sketches, graph components).
* ``plans``      -- the reports, quality checks, ingest jobs and curated tables, each a
                    function of ``(spark, root)`` over the tables stored under ``root``.
* ``streaming``  -- Structured Streaming jobs over the activity feed.
"""

__version__ = "0.1.0"
