"""End-to-end jobs.  Each ``*_job(spark, root)`` reads the tables under ``root``."""
