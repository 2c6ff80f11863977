"""What patrons borrow together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.operators.records import item_links, join_split
from noticeflow.sources.tables import Tables


def co_borrowed_titles(t: Tables, min_patrons: int = 3) -> DataFrame:
    """Pairs of bibs that ``min_patrons`` patrons or more have on loan, and more often than chance.

    ``lift`` is how many times as many patrons have both as would if loans were independent.

    An institutional card has so many titles that its pairs can't be listed.  They needn't be: a pair
    with enough patrons is also listed by another one if only the ``min_patrons - 1`` patrons with most
    titles are left out.  Those are counted afterwards, for the pairs that were found.  Bibs with too few
    patrons are dropped before pairs are made.  The session needs a checkpoint folder.
    """
    patron, bib = "patron_record_id", "bib_record_id"
    held = (t.checkout.select(patron, "item_record_id").join(item_links(t, primary_only=True), "item_record_id")
            .select(patron, bib).dropna().distinct().checkpoint())
    sizes = held.groupBy(patron).count()
    everyone = sizes.count()
    largest = [r[patron] for r in sizes.orderBy(F.desc("count"), patron).limit(min_patrons - 1).collect()]
    is_largest = F.col(patron).isin(largest)

    bibs = (held.groupBy(bib).agg(F.count(F.lit(1)).alias("holders"),
                                  F.collect_set(F.when(is_largest, F.col(patron))).alias("largest"))
            .where(F.col("holders") >= min_patrons))
    baskets = join_split(held.where(~is_largest), bibs.select(bib), bib, "left_semi")
    one, other = (baskets.select(patron, F.col(bib).alias(name)) for name in ("bib_a", "bib_b"))
    pairs = (one.join(other, patron).where("bib_a < bib_b").groupBy("bib_a", "bib_b")
             .agg(F.count(F.lit(1)).alias("listed"))
             .where(F.col("listed") + len(largest) >= min_patrons))
    for side in ("a", "b"):
        pairs = join_split(pairs, bibs.select(F.col(bib).alias(f"bib_{side}"), F.col("holders").alias(f"n_{side}"),
                                              F.col("largest").alias(f"largest_{side}")), f"bib_{side}")
    patrons = F.col("listed") + F.size(F.array_intersect("largest_a", "largest_b"))
    lift = F.col("patrons").cast("double") * everyone / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.withColumn("patrons", patrons).withColumn("lift", lift)
            .where((F.col("patrons") >= min_patrons) & (F.col("lift") > 1))
            .select("bib_a", "bib_b", "patrons", "lift"))
