"""Saved HTML documents as a page table: one whole document per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_html_documents(spark: SparkSession, path: str, glob: str = "*.htm*") -> DataFrame:
    """(url, html) for every file under ``path`` matching ``glob``; url is the file's path.

    Each file is read whole (UTF-8), so a document is never split across rows.
    """
    return (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("url"), F.col("value").alias("html")))
