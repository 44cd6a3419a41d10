"""Jobs: whole entry points that read a data folder, run operators and write the warehouse.

Every job function takes `(spark, data_dir)`, where `data_dir` is a folder of
Parquet detail tables, and returns its result as a DataFrame.
"""
