"""Model each station's expected crash count from its trip volume and street features."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riderisk.analyses.streets import snap_stations, street_features
from riderisk.operators.poisson import fit_poisson, fitted_mean
from riderisk.storage.scratch import stage

log = logging.getLogger(__name__)

FEATURES = ("ln(trip_count)", "streets", "lanes")


@dataclass(frozen=True)
class CrashCountModel:
    """The fitted coefficients by feature, and the stations with their ``expected_crashes``.

    If no finite fit exists, ``coefficients`` is None and ``expected_crashes`` is null.
    """

    coefficients: dict[str, float] | None
    stations: DataFrame


def fit_crash_counts(
    index: DataFrame, nodes: DataFrame, segments: DataFrame
) -> CrashCountModel:
    """Fit a Poisson regression over the indexed stations that are near an intersection."""
    snapped = snap_stations(
        index.select("name", "lat", "lng", "trip_count", "crash_count"), nodes
    )
    stations = stage(
        snapped.join(street_features(segments), "node_id", "left")
        .fillna(0, ["streets", "lanes"])
        .select("name", "trip_count", "streets", "lanes", "crash_count"),
        "station-features",
    ).frame
    fit = fit_poisson(stations, "crash_count", FEATURES)
    coefficients = fit and dict(zip(("intercept", *FEATURES), fit, strict=True))
    log.info("Crash count model: %s", coefficients or "no finite fit")
    return CrashCountModel(
        coefficients,
        stations.withColumn("expected_crashes", fitted_mean(fit, FEATURES)),
    )
