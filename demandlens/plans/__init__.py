"""End-to-end jobs. Each ``run_*`` function takes ``(spark, root)``, where ``root`` is a
folder holding one Parquet file per table, and returns a DataFrame."""
