"""Audiences compared: shared members, A/B tests of spend, and what sets members apart from their parent's profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.operators.membership import INDEX, SEGMENTS
from audiencekpi.session import written_once

#: Standard errors on each side of a 95 % confidence interval.
NORMAL_95 = 1.96


def segment_overlap(sets: DataFrame, segments: DataFrame, names: DataFrame) -> DataFrame:
    """Members shared by each two segments of one parent, zero included.

    ``sets`` are member sets, ``segments`` the numbered segment list (numbered in order of parent and segment id)
    and ``names`` one name per segment key. Profiles are first counted by the combination of segments they
    belong to, so pairs are made per combination, not per profile.
    """
    whole = sets.groupBy("canonical_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(SEGMENTS)))).alias(SEGMENTS))
    combinations = whole.groupBy(SEGMENTS).agg(F.count("*").alias("n"))
    members = combinations.select(F.explode(SEGMENTS).alias(INDEX), "n").groupBy(INDEX).agg(F.sum("n").alias("members"))
    firsts = combinations.select(F.posexplode(SEGMENTS).alias("at", "a"), SEGMENTS, "n")
    pairs = firsts.select("a", F.explode(F.slice(SEGMENTS, F.col("at") + 2, F.size(SEGMENTS))).alias("b"), "n")
    shared = pairs.groupBy("a", "b").agg(F.sum("n").alias("shared_members"))
    listed = segments.select(INDEX, "ps_name", "segment_id").join(names, ["ps_name", "segment_id"]).join(members, INDEX, "left")

    def side(name: str) -> DataFrame:
        return listed.select("ps_name", F.col(INDEX).alias(name), F.col("segment_id").alias(f"{name}_segment_id"), F.col("segment_name").alias(f"{name}_segment_name"),
                             F.coalesce("members", F.lit(0)).alias(f"{name}_members"))

    both = side("a").join(side("b"), "ps_name").where("a < b").join(shared, ["a", "b"], "left")
    return both.select("ps_name", "a_segment_id", "b_segment_id", "a_segment_name", "b_segment_name", "a_members", "b_members",
                       F.coalesce("shared_members", F.lit(0)).alias("shared_members"))


def ab_test(membership: DataFrame, per_profile: DataFrame, value: str, name_a: str, name_b: str, generation: int = 0) -> DataFrame:
    """Per parent, the mean value per member of two segments and a 95 % confidence interval of the difference.

    Members of both groups are left out; members without a value count as 0.
    """
    tagged = membership.where((F.col("v5_flag") == generation) & F.col("segment_name").isin(name_a, name_b))
    in_a = F.col("segment_name") == name_a
    member = tagged.groupBy("ps_name", "canonical_id").agg(F.bool_or(in_a).alias("a"), F.bool_or(~in_a).alias("b")).where("a != b")
    valued = member.join(per_profile.select("canonical_id", F.col(value).alias("value")), "canonical_id", "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    stats = []
    for group in ("a", "b"):
        own = F.when(F.col(group), F.col("value"))
        stats += [F.count(own).alias(f"{group}_members"), F.avg(own).alias(f"{group}_mean"), F.var_samp(own).alias(f"{group}_var")]
    found = valued.groupBy("ps_name").agg(*stats).where("a_members >= 2 AND b_members >= 2").withColumn("diff", F.col("a_mean") - F.col("b_mean"))
    margin = F.lit(NORMAL_95) * F.sqrt(F.col("a_var") / F.col("a_members") + F.col("b_var") / F.col("b_members"))
    return found.select("ps_name", "a_members", "b_members", "a_mean", "b_mean", "diff", (F.col("diff") - margin).alias("ci_low"), (F.col("diff") + margin).alias("ci_high"))


def segment_traits(sets: DataFrame, segments: DataFrame, profiles: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How often each attribute value occurs among a segment's members and among all profiles of their parents.

    Values are compared in lower case without white space around them; missing and blank ones are one value, null.
    ``lift`` is the share among the members divided by that in the base, 0 where no member has the value. Profiles are
    counted by parent, value and combination of segments before anything is multiplied by segments.
    """
    text = lambda c: F.regexp_replace(F.lower(F.col(c).cast("string")), r"^\s+|\s+$", "")
    values = F.array(*(F.struct(F.lit(c).alias("attribute"), F.when(text(c) != "", text(c)).alias("value")) for c in attributes))
    whole = sets.groupBy("canonical_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(SEGMENTS)))).alias(SEGMENTS))
    tagged = profiles.select("canonical_id", "parent_id", F.inline(values)).join(whole, "canonical_id", "left")
    counts = written_once(tagged.groupBy("parent_id", "attribute", "value", SEGMENTS).agg(F.count("*").alias("n")), "trait_counts")
    members = counts.select("parent_id", "attribute", "value", F.explode(SEGMENTS).alias(INDEX), "n")
    of_parent = counts.where("parent_id IS NOT NULL").groupBy("parent_id", "attribute", "value").agg(F.sum("n").alias("n"))
    base = members.select(INDEX, "parent_id").distinct().join(of_parent, "parent_id").groupBy(INDEX, "attribute", "value").agg(F.sum("n").alias("base_profiles"))
    own = members.groupBy(F.col(INDEX).alias("i"), F.col("attribute").alias("a"), F.col("value").alias("v")).agg(F.sum("n").alias("members"))
    same = (F.col(INDEX) == F.col("i")) & (F.col("attribute") == F.col("a")) & F.col("value").eqNullSafe(F.col("v"))
    found = base.join(own, same, "left").withColumn("members", F.coalesce("members", F.lit(0)))
    share = lambda c: F.col(c) / F.sum(c).over(Window.partitionBy(INDEX, "attribute"))
    shares = found.withColumns({"member_share": share("members"), "base_share": share("base_profiles")})
    return shares.join(segments.select(INDEX, "ps_name", "segment_id"), INDEX).select(
        "ps_name", "segment_id", "attribute", "value", "members", "base_profiles", "member_share", "base_share", (F.col("member_share") / F.col("base_share")).alias("lift"))
