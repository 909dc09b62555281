"""Zone comparison reports: revenue rollups, night-time rankings, label distributions and hourly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    grouping,
    min_by,
    row_number,
    struct,
    when,
)

from zonepulse.functions.calendar_flags import is_nighttime
from zonepulse.functions.clock import hour_number, month_label
from zonepulse.functions.columns import sum_where
from zonepulse.operators.clustering import k_means
from zonepulse.runtime import checkpoint


def get_top_night_zones(scored_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each borough's top zones, ranked by night-time risk-adjusted revenue rounded to the cent."""
    rank_window = Window.partitionBy("borough").orderBy(
        F.round("risk_adjusted_revenue", 2).desc(), "zone_id"
    )
    sum_cols = ("trips", "revenue", "risk_adjusted_revenue")
    return (
        scored_df.filter(col("borough").isNotNull() & is_nighttime("hour"))
        .groupBy("borough", "zone_id", "zone_name")
        .agg(
            count("*").alias("night_hours"),
            *(F.sum(name).alias(name) for name in sum_cols),
            avg("safety_score").alias("mean_safety"),
        )
        .withColumn("zone_rank", row_number().over(rank_window))
        .filter(col("zone_rank") <= top_n)
        .select(
            "borough",
            "zone_rank",
            "zone_id",
            "zone_name",
            "night_hours",
            *sum_cols,
            "mean_safety",
        )
    )


def roll_up_revenue(zone_hours_df: DataFrame) -> DataFrame:
    """Compute monthly totals at zone, borough and city level in a single aggregation."""
    keys = ["pickup_month", "borough", "zone_id"]
    level = (
        when(grouping("borough") == 1, "city")
        .when(grouping("zone_id") == 1, "borough")
        .otherwise("zone")
    )
    city_revenue = F.max(when(col("level") == "city", col("revenue"))).over(
        Window.partitionBy("pickup_month")
    )
    totals_df = (
        zone_hours_df.withColumn("pickup_month", month_label("hour"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            (F.sum(col("avg_trip_distance") * col("trips")) / F.sum("trips")).alias(
                "avg_trip_distance"
            ),
            (sum_where(is_nighttime("hour"), "revenue") / F.sum("revenue")).alias(
                "night_revenue_share"
            ),
        )
    )
    measure_cols = ("trips", "revenue", "avg_trip_distance", "night_revenue_share")
    city_share = (col("revenue") / city_revenue).alias("city_revenue_share")
    return totals_df.select(
        "pickup_month", "level", "borough", "zone_id", *measure_cols, city_share
    )


def compute_label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Compute each label's frequency per zone, with statistics on its streaks of consecutive hours."""
    keys = ("zone_id", "zone_cluster")
    # Gaps and islands: the hour number minus the row number is constant within a streak.
    streak_id = hour_number("hour") - row_number().over(
        Window.partitionBy(*keys).orderBy("hour")
    )
    streaks_df = (
        labelled_df.filter(col("zone_id").isNotNull())
        .withColumn("spell_no", streak_id)
        .groupBy(*keys, "spell_no")
        .agg(
            count("*").alias("hours"),
            count_if(is_nighttime("hour")).alias("nights"),
            F.min("hour").alias("start"),
        )
    )
    total_zone_hours = F.sum(F.sum("hours")).over(Window.partitionBy("zone_id"))
    return streaks_df.groupBy(*keys).agg(
        F.sum("hours").alias("labelled_hours"),
        (F.sum("hours") / total_zone_hours).alias("hour_share"),
        F.sum("nights").alias("night_hours"),
        count("*").alias("spells"),
        F.max("hours").alias("longest_spell"),
        min_by("start", struct(-col("hours"), "start")).alias("longest_spell_start"),
    )


def cluster_zone_profiles(zone_hours_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by trip share per hour of day, using the busiest zones as the initial k-means centroids."""
    hour_of_day = F.hour("hour")
    profiles_df = checkpoint(
        zone_hours_df.filter(col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.sum("trips").alias("trips"),
            (sum_where(is_nighttime("hour"), "trips") / F.sum("trips")).alias(
                "night_share"
            ),
            array(
                *(
                    sum_where(hour_of_day == hour, "trips") / F.sum("trips")
                    for hour in range(24)
                )
            ).alias("profile"),
        )
    )
    busiest_zones = profiles_df.orderBy(desc("trips"), "zone_id").take(num_clusters)
    clustered_df = k_means(
        profiles_df, "profile", [zone.profile for zone in busiest_zones]
    )
    sizes_df = clustered_df.groupBy("group_no").agg(count("*").alias("group_zones"))
    return clustered_df.join(sizes_df, "group_no").select(
        "zone_id", "trips", "night_share", "group_no", "group_zones"
    )
