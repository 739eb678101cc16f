"""shelfspark: Spark jobs for an archival catalogue of documents that may be
missing from the shelf.

Packages:

* ``functions``  Column expressions (text folding, missing rules, dates, rounding)
* ``sources``    typed table scans, spreadsheet workbooks, JDBC, append-only sinks
* ``operators``  DataFrame-to-DataFrame operators: reports, search, access, changes, ingest
* ``plans``      ready-to-run jobs of ``(spark, tables_dir)`` with their parameters
* ``streaming``  Structured Streaming forms of the upload and search-attempt paths
* ``session``    the session settings the jobs are designed for
"""

__version__ = "0.1.0"
