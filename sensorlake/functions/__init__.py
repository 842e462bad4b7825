"""Column-level building blocks: payload parsing, sensor rules, time and text helpers.

Everything here returns ``pyspark.sql.Column`` expressions made of Spark's
built-in functions, so they run inside whole-stage code generation on batch
and streaming plans alike.
"""
