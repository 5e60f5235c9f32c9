"""Cyclist casualty analyses by time, location and severity.

The input is geolocated crash reports. Means and sums ignore null casualty counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.categories import vehicle_group
from riderisk.functions.wallclock import WEEKDAYS, hour_of_second, is_weekend
from riderisk.operators.bootstrap import bootstrap_mean
from riderisk.operators.density import kernel_density
from riderisk.operators.ranking import top_rows

# Placeholder values in the contributing factor column.
UNSTATED_CAUSES = ("Unspecified", "Unknown")

UNKNOWN_NEIGHBORHOOD = "Unknown/Mixed"

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def vehicle_groups(crashes: DataFrame) -> DataFrame:
    """Return each vehicle type with its group and crash count, to show what maps to 'Other'."""
    return (
        crashes.filter("vehicle_1 IS NOT NULL")
        .groupBy("vehicle_1")
        .agg(vehicle_group().alias("vehicle_group"), F.expr("count(*) AS crash_count"))
    )


def vehicle_lethality(crashes: DataFrame, more_crashes_than: int = 100) -> DataFrame:
    """Return cyclist deaths per 10,000 crashes for vehicle groups above the crash threshold."""
    return (
        crashes.filter("vehicle_1 IS NOT NULL")
        .groupBy(vehicle_group().alias("vehicle_group"))
        .agg(
            F.expr("count(*) AS total_crashes"),
            F.expr("sum(cyclist_killed) AS total_deaths"),
            F.expr("10000 * sum(cyclist_killed) / count(*) AS lethality_index"),
        )
        .filter(f"total_crashes > {more_crashes_than}")
        .orderBy(F.desc("lethality_index"), "vehicle_group")
    )


def severity_heatmap(crashes: DataFrame) -> DataFrame:
    """Return mean cyclist injuries per crash, with a row per hour and a column per weekday."""
    return _pivot_hour_by_weekday(crashes, "avg(cyclist_injured)")


def crash_heatmap(crashes: DataFrame) -> DataFrame:
    """Count crashes with a row per hour and a column per weekday. Empty cells are null."""
    return _pivot_hour_by_weekday(crashes, "sum(1)")


def casualty_matrix(crashes: DataFrame) -> DataFrame:
    """Cross-tabulate casualty crashes by cyclists killed and injured, zero-filled, in long form."""
    # Wrap the count in a struct so null remains a matrix column; a plain set or map would lose it.
    matrix_rows = (
        crashes.filter("cyclist_injured > 0 OR cyclist_killed > 0")
        .groupBy("cyclist_killed", F.expr("struct(cyclist_injured) AS heading"))
        .agg(F.expr("count(*) AS crashes"))
        .selectExpr("*", "collect_set(heading) OVER () AS headings")
        .groupBy("cyclist_killed", "headings")
        .agg(
            F.expr("map_from_entries(collect_list(struct(heading, crashes))) AS filled")
        )
    )
    return matrix_rows.selectExpr("*", "explode(headings) AS heading").selectExpr(
        "cyclist_killed",
        "heading.cyclist_injured",
        "nvl(filled[heading], 0) AS incident_count",
    )


def hourly_crashes(crashes: DataFrame) -> DataFrame:
    """Count crashes by hour of day across all dates."""
    by_hour = crashes.groupBy(hour_of_second("crash_second").alias("hr"))
    return by_hour.agg(F.expr("count(*) AS crash_count"))


def seasonal_crashes(crashes: DataFrame) -> DataFrame:
    """Count crashes by month of year across all years."""
    return crashes.groupBy(F.expr("month(crash_date) AS mo")).agg(
        F.expr("count(*) AS crash_count")
    )


def identification_severity(crashes: DataFrame) -> DataFrame:
    """Return cyclist injuries per 100 crashes, with and without an identified vehicle."""
    status = "nvl2(vehicle_1, 'Vehicle Identified', 'Unidentified/Hit-Run') AS status"
    return crashes.groupBy(F.expr(status)).agg(
        F.expr("100 * avg(cyclist_injured) AS injury_pct")
    )


def danger_streets(crashes: DataFrame, count: int = 10) -> DataFrame:
    """Return the top streets by cyclist injuries, grouping on trimmed, uppercased names."""
    street_stats = (
        crashes.filter("trim(on_street) <> ''")
        .groupBy(F.expr("upper(trim(on_street)) AS street_name"))
        .agg(
            F.expr("sum(cyclist_injured) AS total_injured"),
            F.expr("count(*) AS total_crashes"),
            F.expr("100 * sum(cyclist_injured) / count(*) AS injury_probability"),
        )
    )
    return top_rows(street_stats, count, "total_injured", "street_name")


def contributing_factors(crashes: DataFrame, count: int = 8) -> DataFrame:
    """Return the top stated causes by cyclist injuries, with their share of all injuries."""
    # Keep the rollup's grand total as an extra row in the ranking to avoid a second scan.
    top_factors = (
        crashes.rollup("factor_1")
        .agg(
            F.expr("sum(cyclist_injured) AS injuries"),
            F.expr("grouping_id() = 1 AS is_total"),
        )
        .filter(f"is_total OR factor_1 NOT IN {UNSTATED_CAUSES}")
        .orderBy(F.desc("is_total"), F.desc_nulls_last("injuries"), "factor_1")
        .limit(count + 1)
    )
    total_injuries = "max(IF(is_total, injuries, NULL)) OVER ()"
    return (
        top_factors.withColumn(
            "pct", F.expr(f"try_divide(100 * injuries, {total_injuries})")
        )
        .filter("NOT is_total")
        .drop("is_total")
    )


def zip_hotspots(
    crashes: DataFrame, neighborhoods: DataFrame, count: int = 15
) -> DataFrame:
    """Return the top ZIP codes by crash count, labelled from a ``zip, neighborhood`` lookup."""
    zip_counts = (
        crashes.filter("zip_code <> '0'")
        .groupBy(F.expr("zip_code AS zip"))
        .agg(F.expr("count(*) AS crash_count"))
    )
    return (
        top_rows(zip_counts, count, "crash_count", "zip")
        .join(neighborhoods, "zip", "left")
        .fillna(UNKNOWN_NEIGHBORHOOD, ["neighborhood"])
        .withColumn("full_label", F.format_string("%s\n(%s)", "zip", "neighborhood"))
    )


def daily_injury_rate(crashes: DataFrame, more_crashes_than: int = 5) -> DataFrame:
    """Return cyclist injuries per crash and day type for each day above the crash threshold."""
    day_type = F.when(is_weekend("weekday(crash_date)"), "Weekend").otherwise("Weekday")
    return (
        crashes.groupBy("crash_date")
        .agg(
            day_type.alias("day_type"),
            F.expr("sum(cyclist_injured) / count(*) AS daily_injury_rate"),
            F.expr("count(*) AS crashes"),
        )
        .filter(f"crashes > {more_crashes_than}")
        .drop("crashes")
    )


def day_type_distribution(daily_rates: DataFrame, points: int = 100) -> DataFrame:
    """Return quartiles and kernel density of ``daily_injury_rate`` for weekends and weekdays."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    observations = daily_rates.filter("daily_injury_rate IS NOT NULL").selectExpr(
        "day_type",
        "daily_injury_rate AS value",
        "1 AS weight",
        *[
            f"percentile(daily_injury_rate, {p}) OVER (PARTITION BY day_type) AS {name}"
            for name, p in quartiles.items()
        ],
    )
    densities = kernel_density(
        observations, points, ["day_type", *quartiles], bandwidth_scale=0.5, overhang=2
    )
    return densities.select("day_type", "point", *quartiles, "x", "density")


def borough_severity(crashes: DataFrame) -> DataFrame:
    """Compare each borough's mean injuries per crash, with a normal 95% CI, to the city mean."""
    return (
        crashes.filter("borough IS NOT NULL")
        .groupBy("borough")
        .agg(
            F.expr("count(cyclist_injured) AS n"),
            F.expr("sum(cyclist_injured) AS injuries"),
            F.expr("stddev_samp(cyclist_injured) AS deviation"),
        )
        .selectExpr(
            "*",
            "try_divide(injuries, n) AS mean",
            f"try_divide({_Z_95} * deviation, sqrt(n)) AS margin",
            "try_divide(sum(injuries) OVER (), sum(n) OVER ()) AS city_avg",
        )
        .selectExpr(
            "borough",
            "n",
            "mean",
            "mean - margin AS ci_low",
            "mean + margin AS ci_high",
            "city_avg",
            "coalesce(mean > city_avg, false) AS above_avg",
        )
    )


def borough_severity_bootstrap(
    crashes: DataFrame, num_resamples: int = 1000
) -> DataFrame:
    """Return mean injuries per crash by borough, with a bootstrap 95% CI (no symmetry assumed)."""
    return bootstrap_mean(crashes, "borough", "cyclist_injured", num_resamples)


def _pivot_hour_by_weekday(crashes: DataFrame, agg_sql: str) -> DataFrame:
    weekday_aggs = [
        F.expr(
            f"{agg_sql} FILTER (WHERE weekday(crash_date) = {day_index}) AS {day_name.lower()}"
        )
        for day_index, day_name in enumerate(WEEKDAYS)
    ]
    return crashes.groupBy(hour_of_second("crash_second").alias("hr")).agg(
        *weekday_aggs
    )
