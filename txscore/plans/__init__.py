"""Whole jobs over a folder of tables.

Every job takes a SparkSession and the folder holding the input tables
(``<name>.parquet`` each) and returns a DataFrame. Jobs that write tables,
models or checkpoints put them in a fresh folder under the session's shared
``spark.checkpoint.dir`` unless given a path.
"""
