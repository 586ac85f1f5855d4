"""Merkle manifest of a document table: every row can be proved against one root digest.

Each row is a leaf.  The leaves of a language form a tree, ordered by doc_id, and the roots of the
languages, ordered by language, form the tree above them.  Two neighbouring nodes make one node of
the next level; a last node without neighbour is hashed alone.

The levels are stored as rows that name their parent.  One row's link spans up to ``SPAN`` levels and
carries the sibling digests on the way, so a tree of a billion leaves is three links high and blocks
of 4096 nodes are all that a task ever holds.  A recursive query then ascends from every leaf at once:
at each link it appends the siblings to the leaf's proof and folds the digest computed from the row
as it is now, which ends at the root only if the row is unchanged.  A leaf's first link is stored with the
leaf, so only the few upper links are looked up.

Digests are lowercase hex SHA-256 of concatenated text and are kept as 32 bytes in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.operators.joins import join_checked_small
from menulake.operators.sequence import with_sequence
from menulake.sources.tables import write_and_reload
from menulake.workspace import run_folder

SPAN = 12
WIDTH = 1 << SPAN
NO_DOCUMENT = ["CAST(NULL AS BIGINT) AS doc_id", "CAST(NULL AS BINARY) AS current"]  # in nodes above the leaves
TOP = 64  # first layer of the tree over the languages
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# The levels inside one block, from the members' digests up, and the members with their siblings.
LEVELS = """aggregate(sequence(1, {span}), array(transform(members, m -> m.digest)), (ls, j) -> IF(j > height, ls, concat(ls, array(
  transform(sequence(0, (size(element_at(ls, -1)) - 1) div 2), i -> unhex(sha2(lower(concat(
    hex(element_at(ls, -1)[2 * i]), coalesce(hex(get(element_at(ls, -1), 2 * i + 1)), ''))), 256)))))))"""
MEMBERS = """transform(members, (m, i) -> struct(m.node, m.digest, m.doc_id, m.current, IF(height = 0, array(), transform(sequence(0, height - 1), j ->
  struct(shiftright(i, j) % 2 = 1 AS before, get(levels[j], shiftright(i, j) ^ 1) AS digest))) AS siblings))"""

FOLDED = """aggregate({siblings}, {start}, (h, s) -> unhex(sha2(lower(
  IF(s.before, concat(hex(s.digest), hex(h)), concat(hex(h), coalesce(hex(s.digest), '')))), 256)))"""
APPENDED = "aggregate({siblings}, {start}, (p, s) -> concat(p, coalesce(s.digest, X'')))"
CLIMB = f"""WITH RECURSIVE climb(doc_id, leaf, node, subroot, folded, proof) AS (
  SELECT doc_id, digest, parent, CAST(NULL AS BINARY), {FOLDED.format(siblings="siblings", start="current")},
    {APPENDED.format(siblings="siblings", start="X''")} FROM {{leaves}}
  UNION ALL
  SELECT c.doc_id, c.leaf, n.parent, coalesce(c.subroot, IF(n.node >= {{top}}, n.digest, NULL)),
    {FOLDED.format(siblings="n.siblings", start="c.folded")}, {APPENDED.format(siblings="n.siblings", start="c.proof")}
  FROM climb c JOIN {{nodes}} n ON c.node = n.node)
SELECT doc_id, lower(hex(leaf)) AS leaf, coalesce(lower(hex(subroot)), {{root}}) AS subroot, {{root}} AS root,
  sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, lower(hex(folded)) = {{root}} AS verified
FROM climb WHERE node = {{summit}}"""


def leaf_digest(*fields: str) -> Column:
    """Digest of the fields: each is ``-`` if NULL, else its length in bytes, ``:`` and its value."""
    texts = [F.col(c).cast("string") for c in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _node(layer: Column | int, first: str) -> Column:
    """Id of the node of ``layer`` whose first leaf has number ``first``."""
    return F.shiftleft((F.lit(layer) if isinstance(layer, int) else layer).cast("long"), 56) + F.col(first)


def _link_layer(level: DataFrame, layer: int, above: int) -> DataFrame:
    """Blocks of (tree, n, pos, first, digest, doc_id, current) nodes, each with its members, their siblings and the node they lead to.

    ``above`` is the layer that the last node of a tree belongs to.
    """
    blocks = level.withColumn("node", _node(layer, "first")).groupBy("tree", "n", F.expr(f"pos div {WIDTH}").alias("pos")).agg(
        F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("pos", "node", "digest", "doc_id", "current"))).alias("members"))
    blocks = blocks.withColumn("height", F.least(F.lit(SPAN), F.when(F.col("n") == 1, 0).otherwise(F.length(F.bin(F.col("n") - 1)))))
    blocks = blocks.withColumn("levels", F.expr(LEVELS.format(span=SPAN)))
    done = F.col("n") <= WIDTH
    return blocks.select("tree", F.expr(f"(n - 1) div {WIDTH} + 1").alias("n"), "pos", "first", F.element_at("levels", -1)[0].alias("digest"), done.alias("done"),
                         _node(F.when(done, above).otherwise(layer + 1), "first").alias("parent"), F.expr(MEMBERS).alias("members"))


def _forest(level: DataFrame, layer: int, above: int | None, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The links of each layer of the trees of ``level``, and the last node of each tree."""
    links, tops = [], None
    while True:
        blocks = write_and_reload(_link_layer(level, layer, above or layer + 1), f"{folder}/layer_{layer}")
        links.append(blocks.select("parent", F.inline("members")))
        top = blocks.where("done").select("tree", "first", "digest", F.col("parent").alias("node"))
        tops = top if tops is None else tops.unionByName(top)
        level = blocks.where("not done").selectExpr("tree", "n", "pos", "first", "digest", *NO_DOCUMENT)
        if level.isEmpty():
            return links, tops
        layer += 1


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Lift Spark's limit on the rows of a recursive query while it runs; every document gives some."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def verify_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    The manifest is built from the rows' fields.  Where ``docs`` has a column ``found_<field>``, that is the value
    found later and the one a row is verified with.  ``proof_sha256`` is the digest of the sibling digests from
    the leaf to the root.

    NULL fields count as such, rows with equal doc_id are ordered by their digests, repeated rows are
    leaves of their own, an empty table gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "manifest")
    found = [f"found_{c}" if f"found_{c}" in docs.columns else c for c in FIELDS]
    leaves = docs.select(F.col("doc_id").cast("long"), "lang", leaf_digest(*FIELDS).alias("leaf"), leaf_digest(*found).alias("current"))
    leaves = write_and_reload(leaves, f"{folder}/digests")
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id"), F.col("leaf"), F.col("current")]
    leaves = with_sequence(leaves, order, name="first", start=0)
    if leaves.isEmpty():
        return leaves.select("doc_id", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    trees = leaves.groupBy(F.col("lang").alias("_lang")).agg(F.min("first").alias("tree"), F.count(F.lit(1)).alias("n"))
    level = join_checked_small(leaves, trees, F.col("lang").eqNullSafe(F.col("_lang")), "inner").select(
        "tree", "n", (F.col("first") - F.col("tree")).alias("pos"), "first", F.col("leaf").alias("digest"), "doc_id", "current")
    (leaves, *links), subroots = _forest(level, 0, TOP, folder)
    subroots = with_sequence(subroots, [F.col("first")], name="pos", start=0)
    n, summit = subroots.count(), subroots
    if n > 1:
        level = subroots.selectExpr("0 AS tree", f"{n} AS n", "pos", "first", "digest", *NO_DOCUMENT)
        more, summit = _forest(level, TOP, None, folder)
        links += more
    nodes = reduce(DataFrame.unionByName, links, leaves.where("false")).select("node", "digest", "parent", "siblings")
    root = summit.select("node", "digest").first()
    with _unlimited_recursion(spark):
        found = spark.sql(CLIMB, leaves=leaves, nodes=nodes, top=TOP << 56,
                          root=root["digest"].hex(), summit=root["node"])
        return write_and_reload(found, f"{folder}/verified")
