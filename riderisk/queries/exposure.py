"""Queries on crash risk relative to trip exposure."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import claims, exposure
from riderisk.plans.adhoc import run_sql
from riderisk.queries.crashes import GROUPED_CRASHES, HOURLY_CRASHES_SQL
from riderisk.queries.demand import HOURLY_DEMAND_SQL, MONTHLY_VOLUME_SQL
from riderisk.queries.shared_sql import NYC_TRIPS, CRASHES, USER_TYPE
from riderisk.sources.warehouse import read_crashes, read_trips


def hourly_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per 100,000 trips by hour of day."""
    return exposure.hourly_risk_rate(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


HOURLY_RISK_RATE_SQL = f"""
SELECT hr, rides AS trip_count, crash_count, 100000 * crash_count / rides AS risk_index
FROM ({HOURLY_DEMAND_SQL}) JOIN ({HOURLY_CRASHES_SQL}) ON hour = hr
"""


def monthly_exposure_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip volume and cyclist injuries by month."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    return exposure.monthly_exposure_injuries(trips, crashes)


MONTHLY_EXPOSURE_INJURIES_SQL = f"""
SELECT month AS mo, strftime(month, '%b %Y') AS mo_str, rides / 1e6 AS trips_millions,
       sum(cyclist_injured)::BIGINT AS injuries
FROM ({MONTHLY_VOLUME_SQL}) JOIN {CRASHES} ON month = date_trunc('month', crash_date)
GROUP BY ALL
"""


def slot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash frequency and severity by day of week and hour."""
    return exposure.slot_exposure(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


SLOT_EXPOSURE_SQL = f"""
SELECT dow_name, hr, count(*) FILTER (is_crash) AS crash_count, avg(injured) AS severity_rate,
       count(*) FILTER (NOT is_crash) AS trip_count,
       1000 * crash_count / trip_count AS frequency_rate
FROM (SELECT true, dayname(crash_date), crash_second // 3600, cyclist_injured FROM {CRASHES}
      UNION ALL
      SELECT false, dayname(started_at), hour(started_at)::INT, NULL FROM {NYC_TRIPS}
     ) happenings(is_crash, dow_name, hr, injured)
GROUP BY dow_name, hr HAVING crash_count > 0 AND trip_count > 0 AND hr IS NOT NULL
"""


def risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hour of the week a crash frequency/severity quadrant to find high-cost slots."""
    return exposure.risk_quadrants(slot_exposure(spark, data_dir))


RISK_QUADRANTS_SQL = f"""
SELECT *, if(severity_rate > sev_median,
             if(frequency_rate > freq_median, 'HIGH RISK', 'HIDDEN COST'),
             if(frequency_rate > freq_median, 'FREQUENT MINOR', 'LOW RISK')) AS quadrant
FROM (SELECT *, median(frequency_rate) OVER () AS freq_median,
             median(severity_rate) OVER () AS sev_median
      FROM ({SLOT_EXPOSURE_SQL}))
"""


def actuarial_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether crashes correlate with trip volume and whether night crashes are more severe."""
    return exposure.actuarial_statistics(slot_exposure(spark, data_dir))


def _two_sided_p_value_sql(t_stat: str, dof: str) -> str:
    """Build the SQL expression for the two-sided p-value of a t-statistic.

    Integrates the t density from |t| to infinity using the midpoint rule with the substitution
    u = |t| / x, then doubles the result.
    """
    u = "((step + 0.5) / 200000)"
    scale = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt({dof} * pi())"
    density = f"(1 + ({t_stat} / {u}) ** 2 / {dof}) ** (-({dof} + 1) / 2)"
    return (
        f"2 * {scale} * abs({t_stat})"
        f" * list_avg([{density} / {u} ** 2 FOR step IN range(200000)])"
    )


ACTUARIAL_STATISTICS_SQL = f"""
WITH slots AS (
  SELECT *, if(hr BETWEEN 6 AND 18, severity_rate, NULL) AS by_day,
         if(hr BETWEEN 6 AND 18, NULL, severity_rate) AS by_night
  FROM ({SLOT_EXPOSURE_SQL})
), fitted AS (
  SELECT count(*) AS n, corr(trip_count, crash_count) AS r,
         r * sqrt((n - 2) / (1 - r * r)) AS r_as_t,
         regr_slope(crash_count, trip_count) AS slope,
         regr_intercept(crash_count, trip_count) AS intercept,
         regr_r2(crash_count, trip_count) AS r_squared,
         var_samp(by_night) / count(by_night) AS a, var_samp(by_day) / count(by_day) AS b,
         (avg(by_night) - avg(by_day)) / sqrt(a + b) AS t_stat,
         (a + b) ** 2 / (a * a / (count(by_night) - 1) + b * b / (count(by_day) - 1)) AS dof
  FROM slots
)
SELECT n, r, {_two_sided_p_value_sql("r_as_t", "(n - 2)")} AS r_p_value, slope, intercept, r_squared,
       t_stat, dof, {_two_sided_p_value_sql("t_stat", "dof")} AS t_p_value
FROM fitted
"""


def exposure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between trip and crash counts across the hours of the week."""
    return actuarial_statistics(spark, data_dir).selectExpr(
        "n", "r", "r_p_value AS p_value"
    )


EXPOSURE_CORRELATION_SQL = (
    f"SELECT n, r, r_p_value AS p_value FROM ({ACTUARIAL_STATISTICS_SQL})"
)


def exposure_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of crashes on trips across the hours of the week."""
    return actuarial_statistics(spark, data_dir).select(
        "slope", "intercept", "r_squared"
    )


EXPOSURE_REGRESSION_SQL = (
    f"SELECT slope, intercept, r_squared FROM ({ACTUARIAL_STATISTICS_SQL})"
)


def night_day_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on crash severity (night minus day)."""
    statistics = actuarial_statistics(spark, data_dir)
    return statistics.selectExpr("t_stat", "dof", "t_p_value AS p_value")


NIGHT_DAY_WELCH_SQL = (
    f"SELECT t_stat, dof, t_p_value AS p_value FROM ({ACTUARIAL_STATISTICS_SQL})"
)


def segment_threat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each vehicle group's lethality by each rider segment's share of trips."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    return exposure.segment_threat_matrix(trips, crashes)


SEGMENT_THREAT_MATRIX_SQL = f"""
SELECT vehicle_class,
       lethality * (SELECT avg(({USER_TYPE} = 'Casual')::INT) FROM {NYC_TRIPS}) AS casual,
       lethality * (SELECT avg(({USER_TYPE} = 'Member')::INT) FROM {NYC_TRIPS}) AS member
FROM (SELECT vehicle_group AS vehicle_class, 10000 * sum(cyclist_killed) / count(*) AS lethality
      FROM {GROUPED_CRASHES} GROUP BY ALL)
"""


_ROWS_PER_YEAR_SQL = """
SELECT Yr, count_if(origin = 'NYC') AS NYC_Trips, count_if(origin = 'JC') AS JC_Trips,
       count_if(origin = 'crash') AS Crashes
FROM (SELECT year(started_at) AS Yr, 'NYC' AS origin FROM NYC_MASTER
      UNION ALL SELECT year(started_at), 'JC' FROM JC_MASTER
      UNION ALL SELECT year(crash_date), 'crash' FROM collisions)
WHERE Yr IS NOT NULL GROUP BY Yr
"""


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year in each master table through the ad hoc SQL interface."""
    return run_sql(spark, data_dir, _ROWS_PER_YEAR_SQL)


ADHOC_SQL_SQL = f"""
SELECT yr::INT AS yr, coalesce(nyc, 0) AS nyc_trips, coalesce(jc, 0) AS jc_trips,
       coalesce(reports, 0) AS crashes
FROM (SELECT year(started_at) AS yr, count(*) FILTER (region = 'NYC') AS nyc,
             count(*) FILTER (region = 'JC') AS jc
      FROM trips WHERE region IN ('NYC', 'JC') GROUP BY yr)
FULL JOIN (SELECT year(crash_date) AS yr, count(*) AS reports FROM {CRASHES} GROUP BY yr) USING (yr)
WHERE yr IS NOT NULL
"""


def crash_trip_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in progress at the time of each crash with cyclist casualties.

    Also counts the subset whose bounding box contains the crash location.
    """
    return claims.crash_trip_exposure(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


CRASH_TRIP_EXPOSURE_SQL = f"""
SELECT collision_id, crashed_at, est_liability, count(ride_id) AS trips_under_way,
       count(*) FILTER (sign(latitude - start_lat) * sign(latitude - end_lat) <= 0
                    AND sign(longitude - start_lng) * sign(longitude - end_lng) <= 0)
         AS trips_passing
FROM (SELECT DISTINCT collision_id, latitude, longitude,
             crash_date + to_seconds(crash_second) AS crashed_at,
             35000::BIGINT * coalesce(cyclist_injured, 0)
               + 500000::BIGINT * coalesce(cyclist_killed, 0) AS est_liability
      FROM {CRASHES} WHERE (cyclist_injured > 0 OR cyclist_killed > 0) AND crashed_at IS NOT NULL)
LEFT JOIN {NYC_TRIPS} ON crashed_at BETWEEN started_at AND ended_at
GROUP BY collision_id, crashed_at, est_liability
"""
