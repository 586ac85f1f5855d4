"""Cut a document table into shards of nearly equal bytes with a k-d tree over its metadata.

The tree starts with all documents and splits again and again: along the metadata column
in which a part spreads widest, at the weighted median of its bytes (a part that must give
an odd number of shards is cut in proportion).  Documents of one language, source or size
so end up close together, and every shard holds about the same number of bytes.

Each metadata column becomes a 16-bit coordinate, followed by 20 bits of a hash of the
document id.  The hash orders rows of equal metadata, so a source that holds a third of all
rows is cut as evenly as any other.  A level's medians are found for all its parts at once:
three histogram passes, each reading 12 more bits of the coordinate.  Only the histograms
(at most 4096 counts for each part) reach the driver, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder

ROW_BYTES = 16
CODE_BITS, TIE_BITS, STEP_BITS = 16, 20, 12


def document_size(text: str) -> Column:
    """Bytes a document takes: its text in UTF-8 (NULL: none) and a fixed part for its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def _number(df: DataFrame, name: str) -> Column:
    """A metadata value as a number that keeps its order; of a text, the first six bytes count."""
    if isinstance(df.schema[name].dataType, T.NumericType):
        return F.col(name).cast("double")
    head = F.rpad(F.hex(F.substring(F.encode(F.col(name).cast("string"), "UTF-8"), 1, 6)), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def _coordinates(df: DataFrame, key: str, dimensions: list[str]) -> DataFrame:
    """Add ``_x0``, ``_x1``, … : the value's place between the column's least and greatest, then the hash."""
    numbers = [F.when(F.isnan(n) | (F.abs(n) == float("inf")), None).otherwise(n)
               for n in (_number(df, d) for d in dimensions)]
    ends = df.agg(*[f(n).alias(f"{f.__name__}{i}") for i, n in enumerate(numbers) for f in (F.min, F.max)]).first()
    top, out = (1 << CODE_BITS) - 1, df
    tie = F.shiftrightunsigned(F.xxhash64(key), 64 - TIE_BITS)
    for i, n in enumerate(numbers):
        low, high = ends[f"min{i}"], ends[f"max{i}"]
        place = (n / 2 - low / 2) / (high / 2 - low / 2) * top if low is not None and high > low else F.lit(0)
        code = F.coalesce(F.floor(place).cast("bigint"), F.lit(0))
        out = out.withColumn(f"_x{i}", F.shiftleft(code, TIE_BITS) + tie)
    return out


def _of_part(values: list[int]) -> Column:
    """The entry of ``values`` for a row's part; a part is named by its first shard."""
    return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), F.col("_part"))


def _split(rows: DataFrame, width: list[int], dimensions: int) -> DataFrame:
    """Split every part of more than one shard at the weighted median of its widest dimension.

    ``width`` holds each part's number of shards and is brought up to date.
    """
    open_parts = rows.where(_of_part(width) > 1)
    spread = [(F.max(x) - F.min(x)).alias(f"s{i}") for i, x in enumerate(
        F.shiftright(f"_x{i}", TIE_BITS) for i in range(dimensions))]
    along, left, cut = [0] * len(width), [0.0] * len(width), [0] * len(width)
    for r in open_parts.groupBy("_part").agg(F.sum("_size").alias("bytes"), *spread).collect():
        p = r["_part"]
        along[p] = max(range(dimensions), key=lambda i: (r[f"s{i}"], -i))
        left[p] = r["bytes"] * (width[p] // 2) / width[p]
    x = F.get(F.array(*[F.col(f"_x{i}") for i in range(dimensions)]), _of_part(along).cast("int"))
    for shift in range(CODE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        among = F.shiftright(x, shift + STEP_BITS) == _of_part([c >> (shift + STEP_BITS) for c in cut])
        bins = open_parts.where(among).groupBy("_part", F.shiftright(x, shift).alias("bin")).agg(
            F.sum("_size").alias("bytes")).collect()
        passed = set()
        for p, at, size in sorted(bins):
            if p not in passed:
                cut[p] = at << shift
                if left[p] <= size:
                    passed.add(p)
                else:
                    left[p] -= size
    step = [w // 2 for w in width]
    for p, half in enumerate(step):
        if half:
            width[p], width[p + half] = half, width[p] - half
    moved = F.when(x > _of_part(cut), _of_part(step)).otherwise(0)
    return rows.withColumn("_part", (F.col("_part") + moved).cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    dimensions: tuple[str, ...] = ("lang", "source", "doc_id"), slice_rows: int = 20_000) -> DataFrame:
    """(``key``, size, text_crc32, shard, slot) of every document.

    ``shard`` is 0 to ``shards`` - 1; ``slot`` numbers a shard's documents from 0 without gaps.
    A document is never cut, so shards differ by about one document.  NULL metadata counts as
    the least value, a NULL text as an empty one; repeated rows stay separate rows.  An empty
    table gives an empty result.  To aim at a number of bytes, pass ``shards_for(docs, bytes)``.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(key), *[F.col(d).alias(f"_d{i}") for i, d in enumerate(dimensions)],
                        document_size(text).alias("_size"), F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("_crc"))
    known = write_and_reload(known, run_folder(spark, "shard_metadata"))
    rows = _coordinates(known, key, [f"_d{i}" for i in range(len(dimensions))])
    rows = rows.withColumn("_part", F.lit(0))
    width = [shards] + [0] * (shards - 1)
    while max(width) > 1:
        rows = write_and_reload(_split(rows, width, len(dimensions)), run_folder(spark, "shard_parts"))
    placed = rows.select(key, F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"),
                         F.col("_part").alias("shard"))
    return _with_slots(placed, key, max(8, -(-known.count() // (shards * slice_rows))))


def _with_slots(placed: DataFrame, key: str, slices: int) -> DataFrame:
    """Number each shard's rows slice by slice, so that no task sorts a whole shard."""
    sliced = placed.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(key, "text_crc32", "size"))
    numbered = sliced.withColumn("_place", inside - 1).join(starts, ["shard", "_slice"])
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("_start") + F.col("_place")).alias("slot"))


def shards_for(docs: DataFrame, target_bytes: int, text: str = "text") -> int:
    """How many shards keep the mean shard within ``target_bytes``."""
    total = docs.agg(F.sum(document_size(text))).first()[0] or 0
    return max(1, -(-total // target_bytes))


def document_shards(spark: SparkSession, lake: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, ready to be written as training shards."""
    sharded = shard_documents(read_table(spark, lake, "documents"), 40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
