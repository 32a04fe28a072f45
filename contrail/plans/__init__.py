"""Runnable jobs and queries. Each public function takes ``(spark, root)``, reads the
source tables under ``root`` and returns a DataFrame; jobs that write tables (Bronze,
Silver, Gold) also register them. ``plans/sql`` holds SQL statements of many results."""
