"""Reports on the log of sent notices: what no longer gets through, and days that went wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import phone_digits
from noticeflow.sources.tables import Tables

CHANNELS = ("sms", "voice")


def _numbers_on_file(t: Tables) -> DataFrame:
    """``patron_record_id, numbers``: each number as digits with the channel that uses it, or none."""
    primary = F.when(F.col("patron_record_phone_type_id") == 1, "voice")
    phones = t.patron_record_phone.select("patron_record_id", primary.alias("channel"),
                                          phone_digits("phone_number").alias("digits"))
    mobiles = (t.varfield_view.where((F.col("record_type_code") == S.PATRON)
                                     & (F.col("varfield_type_code") == S.VF_MOBILE))
               .join(t.patron_view.select(F.col("id").alias("patron_record_id"), "record_num"), "record_num")
               .select("patron_record_id", F.lit("sms").alias("channel"),
                       phone_digits("field_content").alias("digits")))
    return (phones.unionByName(mobiles).where("digits IS NOT NULL").groupBy("patron_record_id")
            .agg(F.collect_set(F.struct("channel", "digits")).alias("numbers")))


def contact_repair_list(t: Tables, sent: DataFrame, days: int = 2) -> DataFrame:
    """Patrons and channels whose notices failed on ``days`` or more dates since the last delivery.

    Notices are first summed up by date, so a card with very many notices is no burden.
    """
    def last(outcome: str):
        return F.max(F.when(F.col("outcome") == outcome, F.col("sent_gmt")))

    by_date = (sent.where(F.col("channel").isin(*CHANNELS))
               .groupBy("patron_record_id", "channel", F.to_date("sent_gmt").alias("date"))
               .agg(last("failed").alias("failed"), last("delivered").alias("delivered")))
    found = (by_date.groupBy("patron_record_id", "channel")
             .agg(F.max("delivered").alias("last_delivered_gmt"), F.collect_list("failed").alias("failures"))
             .withColumn("failed_days", F.size(F.filter("failures", lambda f: F.coalesce(
                 f > F.col("last_delivered_gmt"), F.lit(True)))).cast("long"))
             .where(F.col("failed_days") >= days))

    def digits(numbers):
        return F.array_sort(F.array_distinct(F.transform(numbers, lambda n: n["digits"])))

    listed = F.coalesce("numbers", F.array().cast("array<struct<channel: string, digits: string>>"))
    own = digits(F.filter(listed, lambda n: n["channel"] == F.col("channel")))
    return (found.join(_numbers_on_file(t), "patron_record_id", "left")
            .select("patron_record_id", "channel", "failed_days", "last_delivered_gmt",
                    own.alias("channel_numbers"), digits(listed).alias("all_numbers"))
            .withColumn("other_numbers", F.array_except("all_numbers", "channel_numbers")).drop("all_numbers"))


def unusual_notice_days(sent: DataFrame, times: float = 5) -> DataFrame:
    """Days on which a feed sent far more or fewer notices than its median day.

    Far is more than ``times`` the median distance from that median.  Days without notices count too.
    """
    counts = sent.groupBy("feed", F.to_date("sent_gmt").alias("sent_date")).agg(
        F.count(F.lit(1)).alias("notices")).checkpoint()
    first, last = counts.agg(F.min("sent_date"), F.max("sent_date")).first()
    calendar = counts.select("feed").distinct().select("feed", F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("sent_date"))
    daily = calendar.join(counts, ["feed", "sent_date"], "left").fillna(0, ["notices"])
    usual = daily.groupBy("feed").agg(F.median("notices").alias("usual"))
    distances = daily.join(usual, "feed").withColumn("distance", F.abs(F.col("notices") - F.col("usual")))
    spread = distances.groupBy("feed").agg(F.median("distance").alias("spread"))
    return (distances.join(spread, "feed").where(F.col("distance") > times * F.col("spread"))
            .select("feed", "sent_date", "notices", "usual", "spread"))
