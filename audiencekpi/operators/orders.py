"""What members' orders tell about their segments: where buyers came from, and whether they come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.functions.dates import epoch_to_date_text
from audiencekpi.functions.numbers import number_parts, rounded_total
from audiencekpi.operators.membership import INDEX, SEGMENTS, sized_broadcast

#: Traffic sources by what their page URLs contain, the stronger first.
SOURCE_TAGS = (("social", "=social"), ("search", "=search"), ("cpc", "=cpc"), ("other", "utm_"))
#: An order is credited to a tagged page view at most so many seconds earlier.
CREDIT_SECONDS = 30 * 86400


def _order_values(orders: DataFrame) -> DataFrame:
    """Keyed orders with their value in two parts, ``value`` and ``rest``."""
    value, rest = number_parts(F.col("order_value"), orders.schema["order_value"].dataType)
    return orders.where("canonical_id IS NOT NULL AND time IS NOT NULL").select("canonical_id", "time", value.alias("value"), rest.alias("rest"))


def _per_segment(per_profile: DataFrame, sets: DataFrame, segments: DataFrame, segment_count: int, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    rows = per_profile.join(sets.select("canonical_id", SEGMENTS), "canonical_id").withColumn(INDEX, F.explode(SEGMENTS))
    tags = sized_broadcast(segments.select(INDEX, "ps_name", "segment_id"), segment_count)
    return rows.groupBy(INDEX, *keys).agg(*aggregates).join(tags, INDEX)


def credited_sources(page_views: DataFrame, orders: DataFrame, credit_seconds: int = CREDIT_SECONDS) -> DataFrame:
    """Each keyed order with the source of the buyer's latest tagged page view before it, or ``none``.

    Views and orders are lined up per buyer and period of ``credit_seconds``; a period also gets the last view of the
    one before it, which is all it can need. So a profile with very many rows is spread over the periods. Of views in
    the same second, the stronger source counts.
    """
    period = F.floor(F.col("time") / credit_seconds)
    url, rank = F.lower("page_url"), None
    for strength, (_, mark) in enumerate(SOURCE_TAGS):
        rank = F.when(url.contains(mark), -strength) if rank is None else rank.when(url.contains(mark), -strength)
    tagged = page_views.where("canonical_id IS NOT NULL").select("canonical_id", "time", rank.alias("rank")).where("rank IS NOT NULL")
    views = tagged.groupBy("canonical_id", "time").agg(F.max("rank").alias("rank")).select("canonical_id", period.alias("period"), "time", F.struct("time", "rank").alias("view"))
    carried = views.groupBy("canonical_id", "period").agg(F.max("view").alias("view")).select("canonical_id", F.col("period") + 1, F.col("view.time"), "view")
    bought = _order_values(orders).select("canonical_id", period.alias("period"), "time", F.lit(True).alias("is_order"), "value", "rest")
    so_far = Window.partitionBy("canonical_id", "period").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lined_up = views.union(carried).unionByName(bought, allowMissingColumns=True).withColumn("latest", F.max("view").over(so_far)).where("is_order")
    source = F.get(F.array(*(F.lit(name) for name, _ in SOURCE_TAGS)), -F.col("latest.rank"))
    recent = F.col("time") - F.col("latest.time") <= credit_seconds
    return lined_up.select("canonical_id", F.coalesce(F.when(recent, source), F.lit("none")).alias("source"), "value", "rest")


def traffic_source_revenue(sets: DataFrame, segments: DataFrame, segment_count: int, page_views: DataFrame, orders: DataFrame) -> DataFrame:
    """Per segment and traffic source: buyers, orders and revenue. A segment's orders add up to all orders of its members."""
    per_profile = credited_sources(page_views, orders).groupBy("canonical_id", "source").agg(
        F.count("*").alias("orders"), F.sum("value").alias("value"), F.sum("rest").alias("rest"))
    found = _per_segment(per_profile, sets, segments, segment_count, ["source"], F.count("*").alias("buyers"), F.sum("orders").alias("orders"),
                         rounded_total(F.sum("value"), F.sum("rest")).alias("revenue"))
    return found.select("ps_name", "segment_id", "source", "buyers", "orders", "revenue")


def repeat_buyer_cohorts(sets: DataFrame, segments: DataFrame, segment_count: int, orders: DataFrame) -> DataFrame:
    """Per segment, month of the first order (``cohort_month``) and ``months_later``: how many of the cohort bought
    again in that month, and for how much. Months are calendar months in UTC.
    """
    day = epoch_to_date_text(F.col("time")).cast("date")
    month = F.year(day) * 12 + F.month(day) - 1
    monthly = _order_values(orders).groupBy("canonical_id", month.alias("month")).agg(F.sum("value").alias("value"), F.sum("rest").alias("rest"))
    first = F.min("month").over(Window.partitionBy("canonical_id"))
    cohorts = monthly.withColumn("cohort", first).withColumn("months_later", (F.col("month") - F.col("cohort")).cast("int"))
    found = _per_segment(cohorts, sets, segments, segment_count, ["cohort", "months_later"], F.count("*").alias("buyers"),
                         rounded_total(F.sum("value"), F.sum("rest")).alias("revenue"))
    # Every member of a cohort buys in its first month, so that month's buyers are the cohort.
    whole = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("ps_name", "segment_id", "cohort"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return found.select("ps_name", "segment_id", name.alias("cohort_month"), "months_later", whole.alias("cohort_members"), "buyers", "revenue")
