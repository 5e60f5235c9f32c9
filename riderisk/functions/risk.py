"""Expressions for casualty severity, the risk index and estimated liability."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity points per cyclist injured and killed, and the trip count the index is normalised to.
INJURY_POINTS = 3
DEATH_POINTS = 10
INDEX_TRIPS = 10_000

# Expected claim per cyclist injured and killed, in dollars.
INJURY_COST = 35_000
DEATH_COST = 500_000


def casualty_totals() -> list[Column]:
    """Return the ``crash_count``, ``injuries`` and ``deaths`` aggregates, treating nulls as 0."""
    return [
        F.expr("count(*) AS crash_count"),
        F.expr("coalesce(sum(cyclist_injured), 0) AS injuries"),
        F.expr("coalesce(sum(cyclist_killed), 0) AS deaths"),
    ]


def severity() -> Column:
    """Compute severity points from the ``injuries`` and ``deaths`` columns."""
    return F.expr(f"{INJURY_POINTS} * injuries + {DEATH_POINTS} * deaths")


def risk_index() -> Column:
    """Compute severity points per 10,000 trips, using the ``trip_count`` column."""
    return F.try_divide(severity() * float(INDEX_TRIPS), "trip_count")


def liability(injury_cost: int = INJURY_COST, death_cost: int = DEATH_COST) -> Column:
    """Estimate claim costs from the ``injuries`` and ``deaths`` columns."""
    return F.expr(f"{injury_cost:d}L * injuries + {death_cost:d}L * deaths")
