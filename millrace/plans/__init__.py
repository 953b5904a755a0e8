"""Batch jobs, grouped by business domain. Each job is a function of ``(spark, data_dir)``."""
