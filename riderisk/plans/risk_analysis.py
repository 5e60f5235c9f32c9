"""Risk analysis job: station index, tiers, classifier, watchlist, route network and reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.analyses import routes
from riderisk.analyses.stations import safety_index
from riderisk.functions.risk import DEATH_COST, INJURY_COST
from riderisk.models.classifier import classification_report, train_risk_classifier
from riderisk.models.tiers import TIER_COUNT, insurance_tiers
from riderisk.plans.concurrency import run_concurrently
from riderisk.plans.route_network import (
    export_riskiest_routes,
    store_route_network,
    write_network,
)
from riderisk.plans.station_index import (
    STATION_INDEX_TABLE,
    export_watchlist,
    store_station_index,
)
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table, overwrite_table

log = logging.getLogger(__name__)

Outputs = dict[str, DataFrame]


@dataclass(frozen=True)
class Scenario:
    """Analysis parameters: tier count, claim costs, routes to report and minimum route volume."""

    n_clusters: int = TIER_COUNT
    injury_cost: int = INJURY_COST
    top_n: int = 25
    min_volume: int = 0
    death_cost: int = DEATH_COST

    def __post_init__(self):
        if self.n_clusters < 1 or self.top_n < 0:
            raise ValueError("n_clusters must be at least 1, and top_n at least 0.")


BASE_SCENARIO = Scenario()


def run_risk_analysis(
    trips: DataFrame,
    crashes: DataFrame,
    output_dir: str,
    reuse_network: bool = False,
    scenario: Scenario = BASE_SCENARIO,
) -> DataFrame:
    """Run ``write_analysis`` and return each output's row count and number of trips covered."""
    outputs = write_analysis(trips, crashes, output_dir, reuse_network, scenario)
    return reduce(DataFrame.union, map(_summarize_output, outputs, outputs.values()))


def write_analysis(
    trips: DataFrame,
    crashes: DataFrame,
    output_dir: str,
    reuse_network: bool = False,
    scenario: Scenario = BASE_SCENARIO,
) -> Outputs:
    """Write all outputs to ``output_dir``, overwriting existing ones, and return the main seven.

    For consistency, station outputs share one index and tier assignment, and route outputs share
    one network. A reused network keeps the ``min_volume`` that it was built with.
    """

    def build_station_outputs() -> Outputs:
        index = store_station_index(trips, crashes, output_dir)
        return _write_station_outputs(
            index, partial(_train_and_predict, index), output_dir, scenario
        )

    def build_route_outputs() -> Outputs:
        network = store_route_network(
            trips, crashes, output_dir, reuse_network, scenario.min_volume
        )
        return _write_route_outputs(network.edges, output_dir, scenario)

    station_outputs, route_outputs = run_concurrently(
        trips.sparkSession, build_station_outputs, build_route_outputs
    )
    return station_outputs | route_outputs


def compare_scenarios(
    trips: DataFrame,
    crashes: DataFrame,
    output_dir: str,
    scenarios: Mapping[str, Scenario],
) -> DataFrame:
    """Write each scenario's outputs to a subdirectory named after it; return one summary row each.

    Scenario-independent results are computed once, so extra scenarios do not rescan the trips.
    """
    spark = trips.sparkSession

    def stage_station_results() -> tuple[Table, DataFrame]:
        index = stage(safety_index(trips, crashes), "station-index")
        return index, stage(_train_and_predict(index), "predictions").frame

    (index, predictions), network = run_concurrently(
        spark,
        stage_station_results,
        lambda: stage(routes.route_network(trips, crashes), "routes"),
    )

    def write_scenario(name: str, scenario: Scenario) -> DataFrame:
        scenario_dir = f"{output_dir}/{name}"
        scenario_index = overwrite_table(index.frame, scenario_dir, STATION_INDEX_TABLE)
        filtered_routes = network.frame.where(F.col("volume") >= scenario.min_volume)
        edges = write_network(filtered_routes, scenario_dir).edges
        outputs = _write_station_outputs(
            scenario_index, lambda: predictions, scenario_dir, scenario
        )
        return _summarize_scenario(
            name, outputs | _write_route_outputs(edges, scenario_dir, scenario)
        )

    summaries = run_concurrently(
        spark, *[partial(write_scenario, *item) for item in scenarios.items()]
    )
    return reduce(DataFrame.union, summaries)


def _train_and_predict(index: Table) -> DataFrame:
    return train_risk_classifier(index).predictions


def _write_station_outputs(
    index: Table, predict: Callable[[], DataFrame], output_dir: str, scenario: Scenario
) -> Outputs:
    def write_tiers() -> Outputs:
        tiers = _write_output(
            insurance_tiers(index, scenario.n_clusters), output_dir, "insurance_tiers"
        )
        watchlist = export_watchlist(
            tiers, output_dir, scenario.injury_cost, scenario.death_cost
        )
        return {"insurance_tiers": tiers, "liability_watchlist": watchlist}

    def write_predictions() -> DataFrame:
        predictions = _write_output(predict(), output_dir, "risk_classifier")
        _write_and_log(
            classification_report(predictions), output_dir, "classification_report"
        )
        return predictions

    tier_outputs, predictions = run_concurrently(
        index.frame.sparkSession, write_tiers, write_predictions
    )
    return {
        STATION_INDEX_TABLE: index.frame,
        **tier_outputs,
        "risk_classifier": predictions,
    }


def _write_route_outputs(
    edges: DataFrame, output_dir: str, scenario: Scenario
) -> Outputs:
    _write_and_log(routes.network_summary(edges), output_dir, "network_summary")
    _write_output(routes.risk_map_points(edges), output_dir, "route_origins")
    riskiest_routes = export_riskiest_routes(edges, output_dir, scenario.top_n)
    _log_rows("riskiest_routes", routes.format_for_display(riskiest_routes))
    return {
        "route_risk_graph": edges,
        "riskiest_routes": riskiest_routes,
        "route_risk_map": _write_output(
            routes.risk_map_lines(edges), output_dir, "route_risk_map"
        ),
    }


def _write_output(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    return overwrite_table(df, output_dir, name).frame


def _write_and_log(summary: DataFrame, output_dir: str, name: str) -> None:
    _log_rows(name, _write_output(summary, output_dir, name))


def _log_rows(name: str, small_df: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s:\n%s", name, small_df.toPandas().to_string(index=False))


def _summarize_output(name: str, output: DataFrame) -> DataFrame:
    trip_count_col = "volume" if "volume" in output.columns else "trip_count"
    return output.selectExpr(
        f"'{name}' AS output_name",
        "count(*) AS row_count",
        f"coalesce(sum({trip_count_col}), 0) AS trips_covered",
    )


def _summarize_scenario(name: str, outputs: Outputs) -> DataFrame:
    metric_dfs = [
        outputs["insurance_tiers"].select("insurance_tier"),
        outputs["liability_watchlist"].select("est_liability"),
        outputs["route_risk_graph"].select("volume"),
        outputs["riskiest_routes"].select("path_accidents"),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).select(
        F.lit(name).alias("scenario"),
        F.expr("int(count(DISTINCT insurance_tier)) AS tiers"),
        F.expr("coalesce(sum(est_liability), 0) AS watchlist_liability"),
        F.expr("count(volume) AS routes"),
        F.expr("coalesce(sum(volume), 0) AS route_volume"),
        F.expr("count(path_accidents) AS reported_routes"),
        F.expr("coalesce(sum(path_accidents), 0) AS reported_accidents"),
    )
