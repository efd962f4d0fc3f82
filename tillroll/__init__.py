"""tillroll: sales analytics over invoice lines, written as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- column expressions (revenue, calendar keys, money text, feed rules).
* ``sources``   -- readers and writers: Parquet tables, CSV, workbooks, JDBC.
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, aggregations, joins).
* ``plans``     -- end-to-end jobs that read a table folder and return a result.
* ``streaming`` -- Structured Streaming jobs over the online line feed.
"""

__version__ = "0.1.0"
