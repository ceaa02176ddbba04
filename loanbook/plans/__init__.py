"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query only wires input tables to operators and jobs, using the standard policy. Queries that
write data use a new directory under ``spark.checkpoint.dir``, which exists for the lifetime of the
application. Call the job directly to choose a policy or to retain its output.
"""
