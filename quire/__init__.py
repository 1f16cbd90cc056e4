"""quire: a retail book-and-shop warehouse built as Spark DataFrame jobs.

Raw payloads (fetched catalogue pages, geocoder replies, partner workbooks) are
extracted into bronze tables, cleaned and protected into silver, modelled into a
gold star schema, and summarised by sales reports.  Every job is a lazy
DataFrame plan; Catalyst chooses the physical strategy.

Layout:

* ``functions``  column expressions (text cleaning, HTML, money, dates, privacy)
* ``operators``  table-level building blocks (keep-first, dense keys, ranks, joins)
* ``sources``    table schemas, the layered warehouse, workbooks, JDBC export
* ``plans``      the silver, gold, report, quality and load jobs
* ``streaming``  continuous versions of the bronze loads and sales feeds
* ``jobs``       one ``(spark, folder)`` entry point per job, reading input tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
