"""Crash risk relative to exposure: trip volume in the same hour, month or hour-of-week slot.

Both tables are aggregated before joining, so every join and window here processes at most one row
per month or per hour of the week. Their date ranges are not aligned; filter the inputs first if
that matters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.analyses.crashes import hourly_crashes, vehicle_lethality
from riderisk.analyses.demand import count_trips
from riderisk.functions.categories import rider_segment
from riderisk.functions.significance import correlation_p_value, t_test_p_value
from riderisk.functions.wallclock import hour_of_second, month_start, weekday_name

# First and last night hours, inclusive.
NIGHT_FROM, NIGHT_THROUGH = 19, 5


def hourly_risk_rate(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return crashes per 100,000 trips for each hour of day present in both inputs."""
    return (
        count_trips(trips, F.expr("hour(started_at) AS hr"), name="trip_count")
        .join(hourly_crashes(crashes), "hr")
        .withColumn("risk_index", F.expr("1e5 * crash_count / trip_count"))
    )


def monthly_exposure_injuries(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return trips (in millions) and cyclist injuries for each calendar month in both inputs."""
    monthly_injuries = crashes.groupBy(month_start("crash_date").alias("mo")).agg(
        F.expr("sum(cyclist_injured) AS injuries")
    )
    return (
        count_trips(trips, month_start("started_at").alias("mo"))
        .join(monthly_injuries, "mo")
        .selectExpr(
            "mo",
            "date_format(mo, 'MMM yyyy') AS mo_str",
            "rides / 1e6 AS trips_millions",
            "injuries",
        )
    )


def slot_exposure(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return counts and rates for each hour-of-week slot with both trips and crashes (up to 168).

    ``severity_rate`` is injuries per crash and ``frequency_rate`` is crashes per 1,000 trips.
    """
    trip_counts = count_trips(
        trips,
        F.expr("weekday(started_at) AS weekday"),
        F.expr("hour(started_at) AS hr"),
        name="trip_count",
    )
    crash_stats = crashes.groupBy(
        F.expr("weekday(crash_date) AS weekday"),
        hour_of_second("crash_second").alias("hr"),
    ).agg(
        F.expr("count(*) AS crash_count"),
        F.expr("avg(cyclist_injured) AS severity_rate"),
    )
    return crash_stats.join(trip_counts, ["weekday", "hr"]).select(
        weekday_name("weekday").alias("dow_name"),
        "hr",
        "crash_count",
        "severity_rate",
        "trip_count",
        F.expr("1000 * crash_count / trip_count AS frequency_rate"),
    )


def risk_quadrants(slots: DataFrame) -> DataFrame:
    """Classify each slot by whether its frequency and severity exceed their medians."""
    quadrant_sql = """CASE
        WHEN frequency_rate > freq_median AND severity_rate > sev_median THEN 'HIGH RISK'
        WHEN severity_rate > sev_median THEN 'HIDDEN COST'
        WHEN frequency_rate > freq_median THEN 'FREQUENT MINOR'
        ELSE 'LOW RISK' END"""
    return slots.selectExpr(
        "*",
        "median(frequency_rate) OVER () AS freq_median",
        "median(severity_rate) OVER () AS sev_median",
    ).withColumn("quadrant", F.expr(quadrant_sql))


def actuarial_statistics(slots: DataFrame) -> DataFrame:
    """Run three statistical tests with one observation per slot. Undefined statistics are null.

    Pearson correlation and least-squares regression test whether crashes rise with trip volume.
    Welch's t-test (night minus day) tests whether night crashes are more severe.
    """
    is_night = f"(hr >= {NIGHT_FROM} OR hr <= {NIGHT_THROUGH})"
    moments = slots.selectExpr(
        "count(*) AS n",
        "avg(trip_count) AS trip_mean",
        "avg(crash_count) AS crash_mean",
        "var_samp(trip_count) AS trip_variance",
        "var_samp(crash_count) AS crash_variance",
        "covar_samp(trip_count, crash_count) AS covariance",
        _severity_stats_sql(is_night, "night"),
        _severity_stats_sql(f"NOT {is_night}", "day"),
    )
    statistics = moments.selectExpr(
        "*",
        "try_divide(covariance, sqrt(trip_variance * crash_variance)) AS r",
        "try_divide(covariance, trip_variance) AS slope",
        "try_divide(night.mean - day.mean, sqrt(night.error + day.error)) AS t_stat",
        """try_divide(
               pow(night.error + day.error, 2),
               try_divide(pow(night.error, 2), night.n - 1)
               + try_divide(pow(day.error, 2), day.n - 1)) AS dof""",
    )
    return statistics.select(
        "n",
        "r",
        correlation_p_value("r", "n").alias("r_p_value"),
        "slope",
        F.expr("crash_mean - slope * trip_mean AS intercept"),
        F.expr("r * r AS r_squared"),
        "t_stat",
        "dof",
        t_test_p_value("t_stat", "dof").alias("t_p_value"),
    )


def segment_threat_matrix(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Allocate each vehicle group's lethality index to rider segments by their share of trips."""
    segment_shares = count_trips(trips, rider_segment().alias("user_type")).selectExpr(
        """
        struct(sum(IF(user_type = 'Casual', rides, 0)) / sum(rides) AS casual,
               sum(IF(user_type = 'Member', rides, 0)) / sum(rides) AS member)
    """
    )
    return (
        vehicle_lethality(crashes, more_crashes_than=0)
        .withColumn("share", segment_shares.scalar())
        .selectExpr(
            "vehicle_group AS vehicle_class",
            "lethality_index * share.casual AS casual",
            "lethality_index * share.member AS member",
        )
    )


def _severity_stats_sql(predicate: str, alias: str) -> str:
    """Build SQL for the count, mean and squared standard error of severity in matching slots."""
    severity = f"IF({predicate}, severity_rate, NULL)"
    return f"""struct(count({severity}) AS n, avg({severity}) AS mean,
                      try_divide(var_samp({severity}), count({severity})) AS error) AS {alias}"""
