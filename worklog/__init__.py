"""worklog: work-tracking analytics on Spark.

Issue-tracker exports, Markdown day journals, XML task exports, ticket titles and
title-to-project rules become worklists, timesheets, journal rollovers and
ticket classifications, computed for every user, author and week at once with
DataFrame operations.

Layout:

* ``sources``   declared schemas, readers and validating loaders
* ``functions`` column expressions (formatting, parsing, dates)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs; each ``*_job(spark, root)`` reads the tables
                under ``root`` and returns the result DataFrame
* ``streaming`` Structured Streaming ingest and refresh jobs
"""

__version__ = "0.1.0"
