"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

The rows of a source are the leaves of its tree, in order.  Every ``ARITY`` neighbours are hashed into
their parent until one node is left, and the roots of the sources are the leaves of one more tree.

The proofs of many leaves overlap, so they are not fetched one by one.  Leaves are kept in partitions
of neighbours.  A partition works out the fewest nodes it can't derive from its own leaves (an octopus
multiproof), fetches those once, derives the nodes that its leaves share, and writes each leaf's own
proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noticeflow.llm.ranks import with_places
from noticeflow.session import work_root

ARITY = 3
#: Levels that a partition of leaves derives itself; it has up to ``ARITY ** LEVELS`` leaves.
LEVELS = 6
#: Where a step of a proof leaves room for the hash that is being proved.
OWN = "*"
#: The tree over the sources' roots.  Names of sources' trees start with "=", or are empty.
_TOP = "top"
_NODE = "tree string, size long, level int, pos long, hash string, is_root boolean"


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes and its text, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof in order, without gaps."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _parents(hashes: list[str]) -> list[str]:
    return [_hash("".join(hashes[k:k + ARITY])) for k in range(0, len(hashes), ARITY)]


def level_sizes(size: int) -> list[int]:
    """Nodes on each level of a tree of ``size`` leaves, leaves first."""
    sizes = [size]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // ARITY))
    return sizes


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """``(level, pos)`` of the fewest nodes that leaves ``first`` to ``last`` (inclusive) need to know,
    beside themselves, to derive the root of a tree of ``size`` leaves."""
    for level, n in enumerate(level_sizes(size)[:-1]):
        start, end = first // ARITY * ARITY, min(n, last // ARITY * ARITY + ARITY)
        yield from ((level, pos) for pos in (*range(start, first), *range(last + 1, end)))
        first, last = first // ARITY, last // ARITY


def _nodes(leaves: DataFrame, lowest: int) -> DataFrame:
    """The nodes from level ``lowest`` up, and every root, of the trees with ``leaves``
    (``tree, size, pos, hash``)."""

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        tree, size, start = (table[c][0].as_py() for c in ("tree", "size", "level"))
        top, first, hashes = len(level_sizes(size)) - 1, table["pos"][0].as_py(), table["hash"].to_pylist()
        out = []
        for level in range(start, min(start + LEVELS, top) + 1):
            if level > start:
                hashes, first = _parents(hashes), first // ARITY
            if (level > start or not level) and (level >= lowest or level == top):
                out += [(tree, size, level, first + k, h, level == top) for k, h in enumerate(hashes)]
        return pa.table(list(zip(*out, strict=True)) or [[]] * 6, schema=schema)

    schema = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()),
                        ("pos", pa.int64()), ("hash", pa.string()), ("is_root", pa.bool_())])
    current, found, level = leaves.withColumn("level", F.lit(0)), None, 0
    most = leaves.agg(F.max("size")).first()[0] or 0
    while not level or most > ARITY ** level:
        above = (current.select("tree", "size", "level", "pos", "hash")
                 .groupBy("tree", F.floor(F.col("pos") / ARITY ** LEVELS)).applyInArrow(climb, _NODE)
                 .checkpoint())
        found = above if found is None else found.unionByName(above)
        level += LEVELS
        current = above.where((F.col("level") == level) & ~F.col("is_root"))
    return found


def _upper_steps(first: int, start: int, size: int, known: dict[tuple[int, int], str]) -> list[str]:
    """The steps from the node over leaf ``first`` on level ``start`` to the root."""
    steps = []
    for level, n in enumerate(level_sizes(size)[:-1]):
        if level >= start:
            own = first // ARITY ** level
            run = range(own // ARITY * ARITY, min(n, own // ARITY * ARITY + ARITY))
            steps.append("".join(OWN if pos == own else known[level, pos] for pos in run))
    return steps


def _climbed(own: str, steps: list[str]) -> str:
    for step in steps:
        own = _hash(step.replace(OWN, own))
    return own


def _own_steps(hashes: list[str]) -> list[str]:
    """For each node of a level, its run with room for the node's own hash."""
    return ["".join([*hashes[k - k % ARITY:k], OWN, *hashes[k + 1:k - k % ARITY + ARITY]])
            for k in range(len(hashes))]


def prove_rows(rows: DataFrame, source: Column, key: Column, leaf: Column, **carried: Column
               ) -> DataFrame:
    """``key, leaf, subroot, root, proof`` and the ``carried`` columns for each row.

    ``source`` names the tree of a row, ``key`` orders the rows within it, and ``leaf`` is the row's
    hash (see ``row_hash``).  ``subroot`` is the root of the source's tree, ``root`` that of the whole
    dataset.  ``proof`` has a step for each level: the hashes of a run of neighbours, with ``OWN`` in
    place of the one that is proved (see ``folded``).

    Sources are in binary order, null first.  Null keys come first, rows with equal keys go by their
    hash, and repeated rows are leaves of their own.  No rows give no rows.
    """
    work_root(rows.sparkSession)
    tree = F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source.cast("string")))
    hashed = rows.select(tree.alias("tree"), key.alias("key"), leaf.alias("hash"),
                         F.struct(F.lit(0), *[c.alias(n) for n, c in carried.items()]).alias("carried"))
    leaves = with_places(hashed.checkpoint(), "tree", "key", "hash").withColumn(
        "block", F.floor(F.col("pos") / ARITY ** LEVELS)).checkpoint()
    below = _nodes(leaves.select("tree", "size", "pos", "hash"), LEVELS)
    sources = with_places(below.where("is_root").select(
        F.lit(_TOP).alias("tree"), F.col("tree").alias("source"), "hash"), "tree", "source").checkpoint()
    nodes = below.unionByName(_nodes(sources.drop("source"), 0))

    @F.pandas_udf("array<struct<level: int, pos: long>>")
    def missing(first: pd.Series, last: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "pos": pos} for level, pos in missing_nodes(*leaf_range)]
                          for leaf_range in zip(first, last, size, strict=True)])

    blocks = (leaves.groupBy("tree", "block").agg(F.min("pos").alias("first"), F.max("pos").alias("last"),
                                                  F.first("size").alias("size"))
              .join(sources.select(F.col("source").alias("tree"), F.col("pos").alias("top_pos"),
                                   F.col("size").alias("top_size")), "tree"))

    def of_tree(part: str, tree: Column) -> Column:
        return F.transform(part, lambda n: F.struct(tree.alias("of"), n["level"].alias("level"),
                                                    n["pos"].alias("pos")))

    wanted = (blocks.withColumn("own", missing("first", "last", "size"))
              .withColumn("top", missing("top_pos", "top_pos", "top_size"))
              .select("tree", "block", "top_pos", "top_size", F.explode_outer(F.concat(
                  of_tree("own", F.col("tree")), of_tree("top", F.lit(_TOP)))).alias("node")))
    fetched = wanted.join(
        nodes.select(F.struct(F.col("tree").alias("of"), "level", "pos").alias("node"), "hash"),
        "node", "left").select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), "top_pos",
                               "top_size", "node.of", "node.level", "node.pos", "hash")

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("pos")
        first, size, hashes = own["pos"][0].as_py(), own["size"][0].as_py(), own["hash"].to_pylist()
        known: dict[bool, dict[tuple[int, int], str]] = {False: {}, True: {}}
        for of, level, pos, found in zip(*[others[c].to_pylist() for c in ("of", "level", "pos", "hash")],
                                         strict=True):
            known[of == _TOP][level, pos] = found
        derived = min(LEVELS, len(level_sizes(size)) - 1)
        steps, shared = [], hashes
        for _ in range(derived):
            steps.append(_own_steps(shared))
            shared = _parents(shared)
        in_source = _upper_steps(first, derived, size, known[False])
        in_top = _upper_steps(others["top_pos"][0].as_py(), 0, others["top_size"][0].as_py(), known[True])
        subroot = _climbed(shared[0], in_source)
        upper = in_source + in_top
        proofs = [[level[k // ARITY ** at] for at, level in enumerate(steps)] + upper
                  for k in range(len(hashes))]
        return pa.table([own["key"], own["hash"], pa.array([subroot] * len(hashes)),
                         pa.array([_climbed(subroot, in_top)] * len(hashes)),
                         pa.array(proofs, pa.list_(pa.string())), own["carried"]],
                        ["key", "leaf", "subroot", "root", "proof", "carried"])

    result = T.StructType([leaves.schema["key"], *[T.StructField(n, T.StringType()) for n in (
        "leaf", "subroot", "root")], T.StructField("proof", T.ArrayType(T.StringType())),
        leaves.schema["carried"]])
    proved = leaves.groupBy("tree", "block").cogroup(
        fetched.groupBy("of_tree", "of_block")).applyInArrow(expand, result)
    return proved.select("key", "leaf", "subroot", "root", "proof", *[f"carried.{n}" for n in carried])
