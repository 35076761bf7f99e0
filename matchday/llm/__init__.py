"""Training-corpus preparation over document, page and embedding tables.

Each module holds one operation with its own general interface and a job of
``(spark, data_dir)`` that applies it to the whole table it is meant for.
"""
