"""Exports stored with the types their values have, and read as one table although the types differ.

Every export file gets the narrowest type that holds all its values of a column: ``bigint``,
``double`` or ``string``.  Files with equal types are written together.  The catalogued table
takes the type that holds the values of all files.  Where a typed value would not give the
exported text back (``4.10``, ``-0``), the text is kept beside it, so a column that is
text in the table reads as it was exported, whatever type a file gave it.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.sources.catalog import register_view
from menulake.sources.tables import write_parquet

WHOLE = "^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
DOUBLE_DIGITS = 15  # a double holds every number of so many digits
EXPORTED = "_as_exported"


def _type(whole: Column, number: Column) -> Column:
    return F.when(whole, "bigint").when(number, "double").otherwise("string")


def infer_types(values: DataFrame) -> DataFrame:
    """(lake_key, pos, file_type, table_type) from ``values`` (lake_key, pos, value); columns without values are left out."""
    whole = F.col("value").rlike(WHOLE) & F.col("value").try_cast("bigint").isNotNull()
    number = F.col("value").rlike(NUMBER) & (F.length(F.regexp_replace("value", "[^0-9]", "")) <= DOUBLE_DIGITS)
    per_file = values.where(F.col("value").isNotNull()).groupBy("lake_key", "pos").agg(
        F.min(whole).alias("_whole"), F.min(number).alias("_number"))
    table = per_file.groupBy("pos").agg(_type(F.min("_whole"), F.min("_number")).alias("table_type"))
    return per_file.select("lake_key", "pos", _type(F.col("_whole"), F.col("_number")).alias("file_type")).join(F.broadcast(table), "pos")


def write_typed(rows: DataFrame, columns: list[str], types: DataFrame, folder: str) -> dict[str, list[str]]:
    """Write ``rows`` (lake_key, values) under ``folder``, each file with its own types; the types of each folder written.

    There is one write for each combination of types that occurs, not for each file.
    """
    text = F.array_sort(F.collect_list(F.struct("pos", "file_type")))
    of_file = types.groupBy("lake_key").agg(F.to_json(text).alias("_types"))
    typed = rows.join(of_file, "lake_key", "left").fillna("[]", ["_types"])
    written = {}
    for n, (found,) in enumerate(typed.select("_types").distinct().orderBy("_types").collect()):
        known = {t["pos"]: t["file_type"] for t in json.loads(found)}
        kinds = [known.get(i, "string") for i in range(len(columns))]
        out = []
        for i, (c, kind) in enumerate(zip(columns, kinds, strict=True)):
            value = F.get("values", F.lit(i))
            out.append(value.try_cast(kind).alias(c))
            if kind != "string":
                same = value.try_cast(kind).cast("string") == value
                out.append(F.when(~same, value).alias(c + EXPORTED))
        path = f"{folder}/types_{n}"
        write_parquet(typed.where(F.col("_types") == found).select("lake_key", *out), path, partition_by=["lake_key"])
        written[path] = kinds
    return written


def register_typed(spark: SparkSession, name: str, database: str, columns: list[str], table_types: list[str],
                   written: dict[str, list[str]]) -> None:
    """Catalogue the folders ``written`` as one table ``database.name`` with the types ``table_types``."""
    def read(path: str, kinds: list[str]) -> str:
        fields = []
        for c, kind, wanted in zip(columns, kinds, table_types, strict=True):
            text = f"coalesce(`{c}{EXPORTED}`, CAST(`{c}` AS string))" if kind != "string" else f"`{c}`"
            fields.append(f"{text if wanted == 'string' else f'CAST(`{c}` AS {wanted})'} AS `{c}`")
        return f"SELECT {', '.join(fields)}, lake_key FROM parquet.`{path}`"

    register_view(spark, name, " UNION ALL ".join(read(path, kinds) for path, kinds in written.items()), database)


def column_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """(pos, n_values, n_distinct): the non-NULL and the distinct non-NULL values of each column, in one pass."""
    plain = lambda c: F.col(c) + F.lit(0.0) if dict(table.dtypes)[c] == "double" else F.col(c)  # -0.0 counts as 0.0
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), plain(c).cast("string").alias("value")) for i, c in enumerate(columns)]))
    per_value = table.select(cells.alias("_c")).select("_c.*").groupBy("pos", "value").agg(F.count("value").alias("_n"))
    return per_value.groupBy("pos").agg(F.sum("_n").alias("n_values"), F.count("value").alias("n_distinct"))


def describe_columns(columns: list[str], types: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per column: its types in the files, its type in the table, and its values."""
    spark = types.sparkSession
    names = spark.createDataFrame(list(enumerate(columns)), "pos int, column_name string")
    found = types.groupBy("pos").agg(F.array_sort(F.collect_set("file_type")).alias("file_types"), F.first("table_type").alias("table_type"))
    return reduce(lambda a, b: a.join(b, "pos", "left"), [found, counts], names).select(
        "pos", "column_name", F.coalesce("file_types", F.array().cast("array<string>")).alias("file_types"),
        F.coalesce("table_type", F.lit("string")).alias("table_type"), F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))
