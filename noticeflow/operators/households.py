"""Households: patrons linked through shared phone numbers.

Patrons and phone numbers (compared by digits) form a bipartite graph; a household is a
connected component of it.  Linking patrons pairwise through each number would emit every pair
of patrons sharing a popular number, so the graph keeps numbers as nodes and the components come
from the large-star / small-star iteration (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014).  Every round is a few joins and partial aggregations over the edge list and
converges in a logarithmic number of rounds; each round's edges are checkpointed to the shared
work folder so lineage stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import phone_digits
from noticeflow.session import work_root
from noticeflow.sources.tables import Tables

_LONG_MAX = 9223372036854775807


def _patron_node(pid: Column) -> Column:
    """Order-preserving text key of a patron id; patron keys sort before number keys."""
    negative = pid < 0
    shifted = F.when(negative, pid + F.lit(_LONG_MAX) + F.lit(1)).otherwise(pid)
    return F.concat(F.lit("P"), F.when(negative, F.lit("0")).otherwise(F.lit("1")),
                    F.lpad(shifted.cast("string"), 19, "0"))


def _patron_id(node: Column) -> Column:
    value = F.substring(node, 3, 19).cast("long")
    return F.when(F.substring(node, 2, 1) == "0", value - F.lit(_LONG_MAX) - F.lit(1)).otherwise(
        value)


def _number_node(digits: Column) -> Column:
    return F.concat(F.lit("Q"), digits)


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        edges.select(F.col("b").alias("x"), F.col("a").alias("y")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    adj = _both_ways(edges)
    smallest = adj.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return _undirected(adj.where(F.col("y") > F.col("x")).join(smallest, "x")
                       .select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col("y") < F.col("x"))
    smallest = adj.groupBy("x").agg(F.min("y").alias("m"))
    linked = adj.join(smallest, "x").select(F.col("y").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("x").alias("a"), F.col("m").alias("b"))
    return _undirected(linked.unionByName(own))


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node of the string-keyed edge list ``(a, b)``;
    ``component`` is the smallest node of the node's component."""
    work_root(edges.sparkSession)
    current = _undirected(edges).checkpoint()
    size = current.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        # Both edge sets are distinct, so they are equal when the sizes match and one holds
        # the other.
        nxt_size = nxt.count()
        same = nxt_size == size and nxt.exceptAll(current).limit(1).count() == 0
        current, size = nxt, nxt_size
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    adj = _both_ways(current)
    return adj.groupBy(F.col("x").alias("node")).agg(
        F.least(F.min("y"), F.col("x")).alias("component"))


def phone_edges(t: Tables) -> DataFrame:
    """``(a, b)``: patron node to number node, from phone rows and patron mobile attributes."""
    phones = t.patron_record_phone.select(
        F.col("patron_record_id").alias("pid"), phone_digits("phone_number").alias("digits"))
    cards = t.patron_view.select(F.col("id").alias("pid"), "record_num")
    mobiles = (t.varfield_view.where((F.col("record_type_code") == S.PATRON)
                                     & (F.col("varfield_type_code") == S.VF_MOBILE))
               .select("record_num", phone_digits("field_content").alias("digits"))
               .join(cards, "record_num").select("pid", "digits"))
    held = phones.unionByName(mobiles).where(
        F.col("pid").isNotNull() & F.col("digits").isNotNull())
    return held.select(_patron_node(F.col("pid")).alias("a"),
                       _number_node(F.col("digits")).alias("b")).distinct()


def shared_number_edges(edges: DataFrame) -> DataFrame:
    """The edges of numbers held by two or more patrons.

    A number held by one patron is a leaf that links nobody, so dropping it changes no household
    of two or more; the graph the iteration works on shrinks to the shared numbers.  Edges are
    distinct, so the partial count per number is its patron count.
    """
    shared = (edges.groupBy("b").agg(F.count(F.lit(1)).alias("patrons"))
              .where(F.col("patrons") >= 2).select("b"))
    return edges.join(shared, "b", "left_semi")


def phone_household_groups(t: Tables) -> DataFrame:
    """Patrons in a household of two or more: group id is the household's smallest patron id."""
    labels = connected_components(shared_number_edges(phone_edges(t)))
    patrons = labels.where(F.col("node").startswith("P"))
    sizes = patrons.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (patrons.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(_patron_id(F.col("node")).alias("patron_record_id"),
                    _patron_id(F.col("component")).alias("group_id"), "group_size"))
