"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the tables of a
dataset folder (one ``<table>.parquet`` per table) and runs one operation
over all of their rows, returning a lazy DataFrame."""
