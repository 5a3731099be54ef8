"""End-to-end jobs and reports.

Every public function here with the signature ``(spark, tables_dir)`` reads
the named Parquet tables of ``tables_dir`` (``yellow_trips``, ``green_trips``,
``fhv_trips``, ``fhvhv_trips``, ``yellow_text_trips``, ``source_files``,
``job_runs``) and returns a DataFrame.  Jobs that write use a fresh folder
under the session's shared checkpoint folder and return what they read back.
Where a DuckDB query states the same result, it sits beside the function as
a ``*_SQL`` constant over views named like the tables.
"""
