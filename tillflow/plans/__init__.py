"""End-to-end jobs.  Each ``run_*`` function takes ``(spark, tables_dir)`` and
reads its input tables by name from that folder."""
