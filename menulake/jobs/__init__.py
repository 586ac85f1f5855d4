"""Runnable jobs: each takes a Spark session and a lake folder and returns its result table.

Jobs that publish tables write them under the shared checkpoint folder named by the
session (``spark.checkpoint.dir``) and return what they wrote.
"""
