"""Catalogue records that seem to describe one work, found by the words they share.

Records with the same words are one set.  Two different sets match if they share at least a given part
of all their distinct words.

Of two short sets that match, each has at most two words that the other lacks.  So every short set is
filed under what is left of it without any one or two of its words, and all that is filed in one place
is linked to the smallest set there.  That takes no pairs, however common the words are.  Longer sets
have too many such parts.  They are joined on a few rare words at once and the sizes that fit, and then
checked.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.operators.households import connected_components
from noticeflow.session import work_root
from noticeflow.sources.tables import Tables

#: Rare words that two longer sets must have in common to be compared.
RARE_TOGETHER = 3
#: Stand for rare words where fewer are shared.  No word has a space.
_NO_WORDS = [f" {k}" for k in range(RARE_TOGETHER)]


def bib_texts(t: Tables) -> DataFrame:
    """``bib_record_id, content``: titles, subtitles and authors; plain titles where no MARC title is."""
    title = (F.col("marc_tag") == S.MARC_TITLE_TAG) & F.col("tag").isin("a", "b")
    marc = t.subfield.where((title | ((F.col("marc_tag") == "100") & (F.col("tag") == "a")))
                            & F.col("content").isNotNull())
    titled = marc.where((F.col("marc_tag") == S.MARC_TITLE_TAG) & (F.col("tag") == "a"))
    plain = (t.varfield.where((F.col("varfield_type_code") == S.VF_TITLE) & F.col("marc_tag").isNull())
             .join(titled.select("record_id").distinct(), "record_id", "left_anti"))
    return marc.select(F.col("record_id").alias("bib_record_id"), "content").unionByName(
        plain.select(F.col("record_id").alias("bib_record_id"), F.col("field_content").alias("content")))


def word_sets(texts: DataFrame) -> DataFrame:
    """``bib_record_id, words``: each record's distinct words, sorted.  Width, case, punctuation and order
    don't matter, accents do.  Records without words are left out."""

    @F.pandas_udf("string")
    def composed(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFKC")

    words = F.regexp_extract_all(F.lower(composed("content")), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return (texts.select("bib_record_id", F.explode(words).alias("word"))
            .groupBy("bib_record_id").agg(F.array_sort(F.collect_set("word")).alias("words")))


def _shared_at_least(a: Column, b: Column, percent: int) -> Column:
    """How many words two matching sets of ``a`` and ``b`` words have in common at least."""
    return F.ceil((a + b) * percent / (100 + percent)).cast("int")


def _most_missing(n: Column, percent: int) -> Column:
    """How many of a set's ``n`` words a matching set can lack at most."""
    return F.floor(n * (100 - percent) / 100).cast("int")


def short_links(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links that connect the matching ones of ``sets`` (``node, words``, all different) from
    which at most two words can be missing."""
    n = F.size("words")
    missing = _most_missing(n, percent)
    # Places of the words left out, the later one first; 0 leaves out none.
    parts = (sets.where(missing <= 2)
             .select("node", "words", F.explode(F.sequence(F.lit(0), F.when(missing > 0, n).otherwise(0))).alias("i"))
             .select("node", "words", "i", F.explode(F.sequence(
                 F.lit(0), F.when((missing > 1) & (F.col("i") > 0), F.col("i") - 1).otherwise(0))).alias("j"))
             .select("node", n.alias("n"), F.filter("words", lambda word, at: (at + 1 != F.col("i"))
                                                    & (at + 1 != F.col("j"))).alias("part"))
             .select("node", "n", F.size("part").alias("shared"), F.xxhash64("part").alias("key"),
                     F.hash("part").alias("more")))
    # Whatever matches a set by these words also matches the smallest set that has them.
    smallest = F.first(F.struct("node", "n")).over(
        Window.partitionBy("key", "more", "shared").orderBy("n", "node"))
    return (parts.withColumn("to", smallest)
            .where((F.col("node") != F.col("to.node"))
                   & (F.col("shared") >= _shared_at_least(F.col("n"), F.col("to.n"), percent)))
            .select(F.col("to.node").alias("a"), F.col("node").alias("b")).distinct())


def _rare_together(ranked: DataFrame, width: Column) -> DataFrame:
    """``ranked`` with a row for each ``RARE_TOGETHER`` of the first ``width`` of its ``words``, as ``key``."""
    rows = ranked.withColumn("left", F.slice("words", 1, width)).withColumn("key", F.lit(0).cast("long")).drop("words")
    others = [c for c in rows.columns if c not in ("left", "key")]
    for _ in range(RARE_TOGETHER):
        rows = (rows.select(*others, "left", "key", F.posexplode("left").alias("at", "word"))
                .select(*others, F.slice("left", F.col("at") + 2, F.size("left")).alias("left"),
                        F.xxhash64("key", "word").alias("key")))
    return rows.drop("left")


def long_links(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: the matching pairs of ``sets`` (``node, words``, all different) of which the larger one
    can lack more than two words."""
    # The smaller set of a pair can be short itself.
    def most(n):
        return F.floor(n * 100 / percent).cast("int")

    long = sets.where(_most_missing(most(F.size("words")), percent) > 2)
    each = long.select("node", F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    ranked = (each.join(common, "word").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "word"))).alias("ranked"))
              .select("node", F.size("ranked").alias("n"),
                      F.concat("ranked.word", F.array(*map(F.lit, _NO_WORDS))).alias("words")))
    # Sets that share enough words share the first few of them within the rarest words of both.
    larger = _rare_together(ranked.where(_most_missing(F.col("n"), percent) > 2),
                            _most_missing(F.col("n"), percent) + RARE_TOGETHER)
    smaller = (ranked.withColumnRenamed("n", "own_n")
               .withColumn("n", F.explode(F.sequence("own_n", most(F.col("own_n")))))
               .where(_most_missing(F.col("n"), percent) > 2))
    smaller = _rare_together(smaller, F.col("own_n") + RARE_TOGETHER
                             - _shared_at_least(F.col("own_n"), F.col("n"), percent))
    pairs = (smaller.withColumnRenamed("node", "a").join(larger.withColumnRenamed("node", "b"), ["key", "n"])
             .where((F.col("own_n") < F.col("n")) | (F.col("a") < F.col("b"))).select("a", "b").distinct())
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (pairs.join(long.select(F.col("node").alias("a"), F.col("words").alias("words_a")), "a")
            .join(long.select(F.col("node").alias("b"), F.col("words").alias("words_b")), "b")
            .where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared))
            .select("a", "b"))


def matching_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links between ``sets`` (``node, words``, all different) that share at least ``percent`` of
    all distinct words of both.  They connect all sets that match, directly or over further links."""
    return short_links(sets, percent).unionByName(long_links(sets, percent))


def duplicate_bibs(t: Tables, percent: int = 80) -> DataFrame:
    """``bib_record_id, group_id, waiting_holds`` of the records that match another one.

    Records are in one group if matches lead from one to the other; ``group_id`` is its smallest id.
    """
    work_root(t.subfield.sparkSession)
    bibs = word_sets(bib_texts(t)).checkpoint()
    sets = (bibs.groupBy("words").agg(F.min("bib_record_id").alias("node"), F.count(F.lit(1)).alias("bibs"))
            .checkpoint())
    links = matching_sets(sets.select("node", "words"), percent)
    found = connected_components(links.select(F.col("a").cast("string").alias("a"),
                                              F.col("b").cast("string").alias("b")))
    named = found.select(F.col("node").cast("long").alias("node"), "component")
    smallest = named.groupBy("component").agg(F.min("node").alias("group_id"))
    groups = (sets.join(named.join(smallest, "component").select("node", "group_id"), "node", "left")
              .where(F.col("group_id").isNotNull() | (F.col("bibs") > 1))
              .select("words", F.coalesce("group_id", "node").alias("group_id")))
    waiting = (t.holds.where(F.col("status") == S.WAITING).groupBy(F.col("record_id").alias("bib_record_id"))
               .agg(F.count(F.lit(1)).alias("waiting_holds")))
    return (bibs.join(groups, "words").join(waiting, "bib_record_id", "left")
            .select("bib_record_id", "group_id", F.coalesce("waiting_holds", F.lit(0).cast("long"))
                    .alias("waiting_holds")))
