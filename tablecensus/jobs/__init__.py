"""Ready-to-run jobs over a folder of Parquet tables.

Every job takes a SparkSession and the folder that holds the tables
(``<folder>/<name>.parquet``) and returns a DataFrame; the keyword
parameters carry the defaults a scheduled run would use.
"""
