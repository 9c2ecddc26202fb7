"""Incremental ingestion of card-sale and grading-population data on Spark.

The library reads landed responses of a paged sales-search service and of a
grading-population service, cleans them into typed tables, decides which
watched searches are behind, finds the sales that are new, appends them
without duplicates, flattens grade counts, and reports every row it touched.

Layout:

* ``functions`` – column expressions (JSON access, cleaning rules, keys).
* ``sources``   – readers and writers (tables, watchlist, fetch, snapshots,
  JDBC, the append-only sales table).
* ``operators`` – DataFrame-to-DataFrame steps (pages, hits, incremental
  logic, population flattening, reports).
* ``plans``     – end-to-end batch jobs built from the operators.
* ``streaming`` – the checkpointed Structured Streaming ingest.
"""

PAGE_SIZE = 50
