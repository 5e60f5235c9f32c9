"""Persist the station safety index and export the liability watchlist."""

import logging

from pyspark.sql import DataFrame

from riderisk.analyses.stations import safety_index
from riderisk.functions.risk import DEATH_COST, INJURY_COST
from riderisk.models.tiers import liability_watchlist
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table, export_ranking, overwrite_table

log = logging.getLogger(__name__)

STATION_INDEX_TABLE = "station_safety_index"


def store_station_index(trips: DataFrame, crashes: DataFrame, output_dir: str) -> Table:
    """Create or replace the ``station_safety_index`` table in ``output_dir``."""
    index = overwrite_table(
        safety_index(trips, crashes), output_dir, STATION_INDEX_TABLE
    )
    log.info("Station index: %d stations", index.rows)
    return index


def export_watchlist(
    tiered_stations: DataFrame,
    output_dir: str,
    injury_cost: int = INJURY_COST,
    death_cost: int = DEATH_COST,
) -> DataFrame:
    """Export the stations with the highest liability to CSV and return them."""
    top_stations = liability_watchlist(
        tiered_stations, injury_cost=injury_cost, death_cost=death_cost
    )
    watchlist = stage(top_stations, "watchlist").frame
    export_ranking(watchlist, output_dir, "liability_watchlist")
    return watchlist
