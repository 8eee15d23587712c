"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A query that runs a whole job writes to a new directory under ``spark.checkpoint.dir``, then reads back and
returns the output. To set the output directory or the scope, call the job in :mod:`cuadre.jobs` instead.
"""
