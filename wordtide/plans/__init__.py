"""Predefined plans: functions that take ``(spark, data_dir)``, run a job on stored tables and return its result.

Outputs and checkpoints are written to new directories under ``spark.checkpoint.dir``. Plans with exact results
have an independent DuckDB reference query in an adjacent constant, and the tests compare the two.
"""
