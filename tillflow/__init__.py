"""tillflow: retail, web-log and movie-review data jobs on Apache Spark.

The package turns raw point-of-sale till logs into a partitioned sales fact,
loads warehouse tables behind data-quality gates, keeps file-backed tables up
to date (updates, deletes, change feeds, partition upkeep), runs sales, rating
and web-traffic reports in batch and as streams, and fits linear models.

Every job is a DataFrame plan: Spark SQL expressions, joins, windows and
aggregations that Catalyst optimises and Tungsten executes.  Python runs on
executors only where running user code is the point (``transform_rows`` and
``map_reduce_rows``).

Layout:

* ``tillflow.sources``   -- readers and writers: text, delimited, JSON, Avro,
  JDBC, partitioned Parquet tables, gzip archives.
* ``tillflow.functions`` -- Column-level functions: strict parsing, ids,
  age bands, acceptance and pass/fail aggregates, table functions, SQL
  registration.
* ``tillflow.operators`` -- reusable DataFrame operators: dedupe, void
  cancellation, change feeds, quality gates, table mutation, top-k.
* ``tillflow.plans``     -- end-to-end jobs over named input tables.
* ``tillflow.streaming`` -- Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
