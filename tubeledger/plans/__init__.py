"""End-to-end jobs.  Each ``*_job(spark, base_dir)`` reads the tables it needs
from ``base_dir`` (a folder of ``<table>.parquet`` files) and returns a
DataFrame; the other functions take and return DataFrames."""
