"""Advertising spend: one daily table across platforms, mapped to metros, and divided
among the classes it promoted so that every dollar is conserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import ws_trim
from seatline.operators.dedupe import latest_per_key
from seatline.sources.spend_csv import ingest_spend_csv


def search_ads_daily(ad_stats: DataFrame) -> DataFrame:
    """Search-ads spend per (date, campaign), named by the campaign's latest snapshot."""
    names = ad_stats.groupBy("campaign_id").agg(
        F.max(F.struct("_data_date", "campaign_name")).alias("_n")
    ).select(F.col("campaign_id").alias("_cid"), F.col("_n.campaign_name").alias("campaign_name"))
    daily = ad_stats.groupBy("segments_date", "campaign_id").agg(
        (F.sum("metrics_cost_micros") / F.lit(1_000_000.0)).alias("spend"),
        F.sum("metrics_impressions").alias("impressions"),
        F.sum("metrics_clicks").alias("clicks"),
    )
    return daily.join(names, F.col("campaign_id") == F.col("_cid")).where(
        F.col("campaign_name").isNotNull()
    ).select(
        F.col("segments_date").alias("date"), F.lit("google").alias("platform"),
        F.col("campaign_id").cast("string").alias("campaign_id"), "campaign_name", "spend",
        F.col("impressions").cast("bigint").alias("impressions"), F.col("clicks").cast("bigint").alias("clicks"),
    )


def latest_csv_spend(csv_rows: DataFrame) -> DataFrame:
    """Newest version per key: a re-uploaded file wins, repeated day-and-name rows replace each other."""
    return latest_per_key(csv_rows, ["key"], ["updated_at", "line_number"])


def csv_daily(csv_rows: DataFrame) -> DataFrame:
    latest = latest_csv_spend(csv_rows)
    norm = F.lower(F.trim(F.col("campaign_name")))
    return latest.groupBy("platform", "date", norm.alias("_norm")).agg(
        F.min("campaign_name").alias("campaign_name"),
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    ).select(
        "date", "platform", F.lit(None).cast("string").alias("campaign_id"), "campaign_name", "spend",
        F.col("impressions").cast("bigint").alias("impressions"), F.col("clicks").cast("bigint").alias("clicks"),
    )


def unify_spend(ad_stats: DataFrame, spend_lines: DataFrame, connector: DataFrame | None = None) -> DataFrame:
    """One row per (date, platform, campaign): search ads plus CSV exports. A social-ads
    connector, when given, replaces the CSV rows of its platform."""
    csv = csv_daily(ingest_spend_csv(spend_lines, keep_line=True))
    if connector is not None:
        csv = csv.join(connector.select("platform").distinct(), "platform", "left_anti").unionByName(connector)
    return search_ads_daily(ad_stats).unionByName(csv)


def map_campaigns(spend: DataFrame, prefixes: DataFrame, metros: DataFrame) -> DataFrame:
    """Metro of the longest matching campaign-name prefix (case-sensitive); unmatched rows kept.

    Each distinct name is cut to every length a pattern can have, and the cuts are joined to the patterns by equality.
    """
    names = spend.select("campaign_name").distinct().where(F.col("campaign_name").isNotNull())
    longest = prefixes.agg(F.max(F.length("campaign_name_pattern"))).first()[0] or 0
    lengths = F.sequence(F.lit(0), F.least(F.length("campaign_name"), F.lit(longest)))
    cuts = names.select("campaign_name", F.explode(lengths).alias("_n")).select(
        "campaign_name", F.left("campaign_name", "_n").alias("campaign_name_pattern"))
    best = cuts.join(prefixes.select("campaign_name_pattern", "metro_slug"), "campaign_name_pattern").groupBy("campaign_name").agg(
        F.min(F.struct((-F.length("campaign_name_pattern")).alias("_l"), "campaign_name_pattern", "metro_slug")).alias("_b")
    ).select(F.col("campaign_name").alias("_name"), F.col("_b.metro_slug").alias("metro_slug"))
    slugs = metros.where(F.col("slug").isNotNull()).groupBy(F.col("slug").alias("_slug")).agg(
        F.min("metro_key").alias("metro_key")
    )
    return (
        spend.join(best, F.col("campaign_name").eqNullSafe(F.col("_name")), "left")
        .join(slugs, F.col("metro_slug") == F.col("_slug"), "left")
        .select("date", "platform", "campaign_id", "campaign_name", "spend", "metro_slug", "metro_key")
    )


def spend_conservation_audit(unified: DataFrame, ad_stats: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """(platform, date) where unified spend differs from its sources by more than 0.01."""
    left = unified.groupBy("platform", "date").agg(F.sum("spend").alias("left_spend"))
    named = ad_stats.where(F.col("campaign_name").isNotNull()).select("campaign_id").distinct()
    google = ad_stats.join(named, "campaign_id", "left_semi").groupBy(F.col("segments_date").alias("date")).agg(
        (F.sum("metrics_cost_micros") / F.lit(1_000_000.0)).alias("right_spend")
    ).withColumn("platform", F.lit("google"))
    social = latest_csv_spend(csv_rows).groupBy("platform", "date").agg(F.sum("spend").alias("right_spend"))
    right = google.select("platform", "date", "right_spend").unionByName(social)
    j = left.join(right, ["platform", "date"], "full_outer")
    l_ = F.coalesce("left_spend", F.lit(0.0))
    r_ = F.coalesce("right_spend", F.lit(0.0))
    return j.select("platform", "date", l_.alias("left_spend"), r_.alias("right_spend")).where(
        F.abs(F.col("left_spend") - F.col("right_spend")) > 0.01
    )


def connector_spend(feed: DataFrame, account_id: str) -> DataFrame:
    """Daily spend per campaign of one account of the social-ads connector's feed, which other businesses share."""
    name = ws_trim("campaign_name")
    return feed.where(F.col("account_id") == account_id).select(
        "date", F.lit("meta").alias("platform"), F.col("campaign_id").cast("string").alias("campaign_id"),
        name.alias("campaign_name"), F.lower(name).alias("campaign_name_norm"), "spend", "impressions", "clicks")
