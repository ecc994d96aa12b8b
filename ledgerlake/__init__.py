"""ledgerlake: sales-data ingestion, reporting and versioned tables as Spark jobs.

The package turns raw CSV landing files into typed tables, answers the sales
and catalog reports with DataFrame/SQL plans, keeps versioned tables with
insert, update, merge, history, time travel, compaction and retention, and
manages managed and external catalog tables.

Subpackages:

* ``sources``    - reading landing files, CSV scans, input tables.
* ``functions``  - column expressions shared by the reports (money, text).
* ``operators``  - DataFrame transforms: relational helpers, row changes,
                   the versioned table store and its maintenance.
* ``plans``      - the registered jobs and reports, each ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the ingest and reports.
"""

__all__ = ["session"]
