"""Batch jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that also write tables accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that can be expressed in plain SQL have a ``.sql`` file of the same name
alongside them, and the tests compare the two results.
"""
