"""tripflow: Spark jobs for a monthly taxi and ride-hail trip lake.

The package is organised by role:

* ``tripflow.functions`` -- column expressions (time parsing, calendar parts,
  tip ratio, text normalisation, month arithmetic).
* ``tripflow.sources`` -- dataset specs, the partitioned trip lake, ingest of
  monthly Parquet and CSV files, and conversion to declared types.
* ``tripflow.operators`` -- DataFrame-to-DataFrame building blocks: the hourly
  route rollup, data-quality checks, coverage and run bookkeeping, sketches,
  the demand model.
* ``tripflow.plans`` -- end-to-end jobs and reports that read a folder of
  tables and return a DataFrame.
* ``tripflow.streaming`` -- Structured Streaming versions of ingest, rollup,
  deduplication and windowed counts.
"""

__version__ = "0.1.0"
