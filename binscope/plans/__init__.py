"""Jobs: each reads the tables of a data folder and returns a result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
name (``campaign_rows.parquet``, ``export_files.parquet``, ...).
"""
