"""End-to-end jobs.  Each job has a core function over DataFrames and a
``*_job(spark, root)`` entry that reads the tables from folder ``root``."""
