"""tallyho: audited analytical tables on Apache Spark.

The package turns raw trip, message and run-document tables into published,
audited tables:

* ``sources``    read declared tables, relational stores and whole-text documents
* ``functions``  column expressions (hour flooring, millisecond latency, JSON checks,
                 repeatable ids and sentences)
* ``operators``  DataFrame -> DataFrame building blocks (rollups, audits, upserts,
                 run-archive selection, node lineage)
* ``plans``      complete jobs that read tables, write versioned tables and report
* ``streaming``  Structured Streaming variants of the jobs, restartable from a checkpoint

Everything is expressed with the DataFrame / SQL API so that Catalyst can prune,
push down and plan the work; Python runs inside tasks only where Spark has no
built-in equivalent (strict JSON validation, run-document assembly state).
"""

__version__ = "0.1.0"
