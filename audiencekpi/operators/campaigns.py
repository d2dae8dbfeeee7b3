"""Email campaigns: whom they reached, and the orders that followed a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.functions.numbers import number_parts, rounded_total
from audiencekpi.operators.membership import INDEX, SEGMENTS, sized_broadcast

#: An order is credited to a click at most so many seconds earlier.
CREDIT_SECONDS = 30 * 86400


def credited_orders(email: DataFrame, orders: DataFrame, credit_seconds: int = CREDIT_SECONDS) -> DataFrame:
    """Orders with the campaign of the buyer's latest click before them (``canonical_id, campaign_id`` and the order
    value in two parts, ``order_value`` and ``order_rest``).

    Clicks and orders are lined up per buyer and period of ``credit_seconds``; a period also gets the last click of
    the one before it, which is all it can need. So a buyer with very many rows is spread over the periods.
    """
    period = F.floor(F.col("time") / credit_seconds)
    clicks = email.where("event_type = 'click' AND campaign_id IS NOT NULL AND canonical_id IS NOT NULL").groupBy("canonical_id", "time").agg(F.max("campaign_id").alias("campaign_id"))
    clicks = clicks.select("canonical_id", period.alias("period"), "time", F.struct("time", "campaign_id").alias("click"))
    carried = clicks.groupBy("canonical_id", "period").agg(F.max("click").alias("click")).select("canonical_id", F.col("period") + 1, F.col("click.time"), "click")
    exact, rest = number_parts(F.col("order_value"), orders.schema["order_value"].dataType)
    bought = orders.where("canonical_id IS NOT NULL").select("canonical_id", period.alias("period"), "time", F.lit(True).alias("is_order"), exact.alias("order_value"), rest.alias("order_rest"))
    lined_up = clicks.union(carried).unionByName(bought, allowMissingColumns=True)
    so_far = Window.partitionBy("canonical_id", "period").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = lined_up.withColumn("latest", F.max("click").over(so_far)).where(F.col("is_order") & (F.col("time") - F.col("latest.time") <= credit_seconds))
    return found.select("canonical_id", F.col("latest.campaign_id").alias("campaign_id"), "order_value", "order_rest")


def campaign_kpis(sets: DataFrame, segments: DataFrame, segment_count: int, email: DataFrame, orders: DataFrame) -> DataFrame:
    """Per segment and campaign: members reached, opening, clicking and buying, their orders and revenue.

    Rows of one profile and campaign are reduced to one before they meet the segments.
    """
    events = email.where("event_type IN ('send', 'open', 'click') AND campaign_id IS NOT NULL AND canonical_id IS NOT NULL")
    rows = events.select("canonical_id", "campaign_id", "event_type").unionByName(
        credited_orders(email, orders).withColumn("event_type", F.lit("order")), allowMissingColumns=True)
    did = {kind: F.bool_or(F.col("event_type") == kind).alias(kind) for kind in ("send", "open", "click", "order")}
    per_profile = rows.groupBy("canonical_id", "campaign_id").agg(
        *did.values(), F.count_if(F.col("event_type") == "order").alias("orders"), F.sum("order_value").alias("revenue"), F.sum("order_rest").alias("revenue_rest"))
    exploded = per_profile.join(sets.select("canonical_id", SEGMENTS), "canonical_id").withColumn(INDEX, F.explode(SEGMENTS))
    counts = [F.count_if(kind).alias(name) for kind, name in (("send", "recipients"), ("open", "openers"), ("click", "clickers"), ("order", "buyers"))]
    found = exploded.groupBy(INDEX, "campaign_id").agg(*counts, F.sum("orders").alias("orders"), rounded_total(F.sum("revenue"), F.sum("revenue_rest")).alias("revenue"))
    tags = sized_broadcast(segments.select(INDEX, "ps_name", "segment_id"), segment_count)
    return found.join(tags, INDEX).select("ps_name", "segment_id", "campaign_id", "recipients", "openers", "clickers", "buyers", "orders", "revenue")
