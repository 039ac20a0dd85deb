"""Tornado outbreaks: runs of tornadoes in a region with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions import instant_micros
from eventmarts.operators.rollups import cohort_names


def tornado_outbreaks(fact: DataFrame, pause_hours: int = 6) -> DataFrame:
    """Span, size, toll and peak rating of each regional cohort's outbreaks.

    A tornado joins the outbreak of the one before it when at most `pause_hours`
    lie between them. Tornadoes are first combined per region and instant, so
    the ordered pass over a region grows with the calendar and not with the data.
    """
    events = fact.where("record_status = 'confirmed' and occurred_at_utc is not null").distinct()
    rating = F.when(F.col("rating_value").isNotNull(), F.struct("rating_value", "rating_code"))
    instants = events.withColumn("region", F.explode(cohort_names())).groupBy("region", "occurred_at_utc").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("state").alias("states"), F.sum("injuries").alias("injuries"),
        F.sum("fatalities").alias("fatalities"), F.max(rating).alias("rating"))
    in_order = Window.partitionBy("region").orderBy("occurred_at_utc")
    at = instant_micros("occurred_at_utc")
    begins = F.coalesce(at - F.lag(at).over(in_order) > pause_hours * 3_600_000_000, F.lit(True))
    return (
        instants.withColumn("begins", begins.cast("int")).withColumn("outbreak", F.sum("begins").over(in_order))
        .groupBy("region", "outbreak").agg(
            F.min("occurred_at_utc").alias("started_at"), F.max("occurred_at_utc").alias("ended_at"),
            F.sum("n").alias("tornadoes"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("states")))).alias("states"),
            F.sum("injuries").cast("long").alias("injuries"), F.sum("fatalities").cast("long").alias("fatalities"),
            F.max("rating").getField("rating_code").alias("max_rating"))
        .drop("outbreak")
    )
