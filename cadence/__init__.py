"""cadence: recurring-report operations on Spark.

A catalog of recurring reports, the logs their runs leave behind and the
sheets and files they feed are ordinary tables. This package turns the
questions a report team asks about them -- which reports are due, what
depends on what, which keep failing, how long they take, how much time they
save -- into DataFrame and Structured Streaming jobs, and it moves report
results between SQL, CSV, tables and workbooks.

Layout:

* ``functions``  column expressions (dates, recurrence rules, text rendering)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers and writers (tables, CSV, SQL text, JDBC, workbooks)
* ``streaming``  Structured Streaming jobs over the log tables
* ``plans``      complete jobs taking ``(spark, data_dir)`` that read the
                 catalog tables and return the result DataFrame
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
