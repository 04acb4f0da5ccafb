"""Complete jobs: read tables, build models, audit, publish, report.

Each job that a scheduler calls takes ``(spark, data_dir)``, where
``data_dir`` is a folder of Parquet tables named after the sources
(``taxi_trips.parquet``, ``messages.parquet`` and so on). Results are written
as versioned tables under the session's warehouse (see ``warehouse``), and the
job returns the published rows as a DataFrame.
"""
