"""Queries on crash frequency and severity."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import crashes
from riderisk.functions.categories import VEHICLE_GROUPS
from riderisk.functions.wallclock import WEEKDAYS
from riderisk.queries.shared_sql import CRASHES
from riderisk.sources.warehouse import read_crashes, read_neighborhoods

_VEHICLE_GROUP_VALUES = ", ".join(
    str((alias, group))
    for group, aliases in VEHICLE_GROUPS.items()
    for alias in aliases
)

GROUPED_CRASHES = f"""(
SELECT *, coalesce(listed_group, 'Other') AS vehicle_group
FROM {CRASHES} LEFT JOIN (VALUES {_VEHICLE_GROUP_VALUES}) listed(vehicle_1, listed_group) USING (vehicle_1)
WHERE vehicle_1 IS NOT NULL
)"""


def vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle group and crash count for each reported vehicle type."""
    return crashes.vehicle_groups(read_crashes(spark, data_dir))


VEHICLE_GROUPS_SQL = f"""
SELECT vehicle_1, vehicle_group, count(*) AS crash_count FROM {GROUPED_CRASHES} GROUP BY ALL
"""


def vehicle_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle groups by cyclist deaths per 10,000 crashes."""
    return crashes.vehicle_lethality(read_crashes(spark, data_dir))


VEHICLE_LETHALITY_SQL = f"""
SELECT vehicle_group, count(*) AS total_crashes, sum(cyclist_killed)::BIGINT AS total_deaths,
       10000 * total_deaths / total_crashes AS lethality_index
FROM {GROUPED_CRASHES} GROUP BY vehicle_group HAVING total_crashes > 100
"""


def _heatmap_sql(agg_expr: str) -> str:
    pivot_columns = ", ".join(
        f"max(cell) FILTER (day = '{day}') AS {day.lower()}" for day in WEEKDAYS
    )
    return f"""
    SELECT hr, {pivot_columns}
    FROM (SELECT crash_second // 3600 AS hr, dayname(crash_date) AS day, {agg_expr} AS cell
          FROM {CRASHES} GROUP BY ALL)
    GROUP BY hr
    """


def severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cyclist injuries per crash by hour and day of week."""
    return crashes.severity_heatmap(read_crashes(spark, data_dir))


SEVERITY_HEATMAP_SQL = _heatmap_sql("avg(cyclist_injured)")


def crash_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by hour and day of week."""
    return crashes.crash_heatmap(read_crashes(spark, data_dir))


CRASH_HEATMAP_SQL = _heatmap_sql("count(*)")


def casualty_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate crashes by cyclists killed and injured to show common claim scenarios."""
    return crashes.casualty_matrix(read_crashes(spark, data_dir))


CASUALTY_MATRIX_SQL = f"""
WITH kept AS (
  SELECT cyclist_killed AS killed, cyclist_injured AS injured
  FROM {CRASHES} WHERE killed > 0 OR injured > 0
), cells AS (
  SELECT cyclist_killed, unnest((SELECT list(DISTINCT injured) FROM kept)) AS cyclist_injured
  FROM (SELECT DISTINCT killed AS cyclist_killed FROM kept)
)
SELECT *, (SELECT count(*) FROM kept
           WHERE killed IS NOT DISTINCT FROM cyclist_killed
             AND injured IS NOT DISTINCT FROM cyclist_injured) AS incident_count
FROM cells
"""


def hourly_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by hour of day."""
    return crashes.hourly_crashes(read_crashes(spark, data_dir))


HOURLY_CRASHES_SQL = f"""
SELECT crash_second // 3600 AS hr, count(*) AS crash_count FROM {CRASHES} GROUP BY hr
"""


def seasonal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by month of year."""
    return crashes.seasonal_crashes(read_crashes(spark, data_dir))


SEASONAL_CRASHES_SQL = f"""
SELECT month(crash_date)::INT AS mo, count(*) AS crash_count FROM {CRASHES} GROUP BY mo
"""


def identification_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cyclist injuries per 100 crashes for identified and unidentified vehicles."""
    return crashes.identification_severity(read_crashes(spark, data_dir))


IDENTIFICATION_SEVERITY_SQL = f"""
SELECT if(vehicle_1 IS NULL, 'Unidentified/Hit-Run', 'Vehicle Identified') AS status,
       100 * avg(cyclist_injured) AS injury_pct
FROM {CRASHES} GROUP BY status
"""


def danger_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 streets by cyclist injuries."""
    return crashes.danger_streets(read_crashes(spark, data_dir))


DANGER_STREETS_SQL = f"""
SELECT upper(replace(trim(on_street, ' '), 'ß', 'ss')) AS street_name,
       sum(cyclist_injured)::BIGINT AS total_injured, count(*) AS total_crashes,
       100 * total_injured / total_crashes AS injury_probability
FROM {CRASHES} WHERE street_name <> ''
GROUP BY street_name ORDER BY total_injured DESC NULLS LAST, street_name LIMIT 10
"""


def contributing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 contributing factors by cyclist injuries, excluding unspecified ones."""
    return crashes.contributing_factors(read_crashes(spark, data_dir))


CONTRIBUTING_FACTORS_SQL = f"""
SELECT *, 100 * injuries / nullif(sum(injuries) OVER (), 0) AS pct
FROM (SELECT factor_1, sum(cyclist_injured)::BIGINT AS injuries FROM {CRASHES} GROUP BY ALL)
QUALIFY factor_1 NOT IN {crashes.UNSTATED_CAUSES}
ORDER BY injuries DESC NULLS LAST, factor_1 LIMIT 8
"""


def zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 ZIP codes by crash count, with their neighborhoods."""
    return crashes.zip_hotspots(
        read_crashes(spark, data_dir), read_neighborhoods(spark, data_dir)
    )


ZIP_HOTSPOTS_SQL = f"""
SELECT *, zip || chr(10) || '(' || neighborhood || ')' AS full_label
FROM (SELECT zip_code AS zip, count(*) AS crash_count,
             coalesce(neighborhood, 'Unknown/Mixed') AS neighborhood
      FROM {CRASHES} LEFT JOIN neighborhoods ON zip = zip_code
      WHERE zip_code <> '0' GROUP BY ALL)
ORDER BY crash_count DESC, zip LIMIT 15
"""


def daily_injury_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cyclist injuries per crash for each date, labeled as weekend or weekday."""
    return crashes.daily_injury_rate(read_crashes(spark, data_dir))


DAILY_INJURY_RATE_SQL = f"""
SELECT crash_date, if(isodow(crash_date) > 5, 'Weekend', 'Weekday') AS day_type,
       sum(cyclist_injured) / count(*) AS daily_injury_rate
FROM {CRASHES} GROUP BY crash_date HAVING count(*) > 5
"""


def day_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and kernel density of daily injury rates for weekends and weekdays."""
    return crashes.day_type_distribution(daily_injury_rate(spark, data_dir))


DAY_TYPE_DISTRIBUTION_SQL = f"""
WITH days AS (
  SELECT day_type, daily_injury_rate AS rate FROM ({DAILY_INJURY_RATE_SQL}) WHERE rate IS NOT NULL
), shapes AS (
  SELECT day_type, quantile_cont(rate, [0.25, 0.5, 0.75]) AS quartiles,
         0.5 * stddev_samp(rate) * count(*) ** -0.2 AS h,
         min(rate) - 2 * h AS low, max(rate) + 2 * h AS high
  FROM days GROUP BY day_type HAVING min(rate) < max(rate)
), grid AS (
  SELECT *, low + (high - low) * point / 99 AS x
  FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
)
SELECT day_type, point, quartiles[1] AS q1, quartiles[2] AS median, quartiles[3] AS q3, x,
       avg(exp(-(((x - rate) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN days USING (day_type) GROUP BY ALL
"""


def borough_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cyclist injuries per crash by borough, with a 95% confidence interval."""
    return crashes.borough_severity(read_crashes(spark, data_dir))


BOROUGH_SEVERITY_SQL = f"""
WITH placed AS (SELECT * FROM {CRASHES} WHERE borough IS NOT NULL)
SELECT *, coalesce(mean > city_avg, false) AS above_avg
FROM (SELECT borough, count(cyclist_injured) AS n, avg(cyclist_injured) AS mean,
             mean - 1.96 * stddev_samp(cyclist_injured) / sqrt(n) AS ci_low,
             mean + 1.96 * stddev_samp(cyclist_injured) / sqrt(n) AS ci_high,
             (SELECT avg(cyclist_injured) FROM placed) AS city_avg
      FROM placed GROUP BY borough)
"""


def borough_severity_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cyclist injuries per crash by borough, with a 95% bootstrap interval."""
    return crashes.borough_severity_bootstrap(read_crashes(spark, data_dir))
