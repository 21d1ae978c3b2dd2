"""End-to-end jobs: each takes ``(spark, data_dir)``, runs on that dataset and returns its result.

These modules only wire readers, operators and tables together. Jobs that write tables use their
own scratch warehouse, so they never modify the dataset or any other table.
"""
