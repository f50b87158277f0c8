"""Store the data behind every dashboard panel as one small table each."""

import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railwait.functions.display import format_time_of_day
from railwait.functions.waits import minutes
from railwait.operators.projection import union_all
from railwait.plans import maps, waits
from railwait.session import run_concurrently
from railwait.sources.parquet import StagedOverwrite
from railwait.sources.scratch import temporary_folder, write_and_reload
from railwait.sources.storage import Location

log = logging.getLogger(__name__)

PANELS = ("kpi", "map", "heatmap", "histogram", "busiest", "shortest", "next")


def build_summary_panels(
    stations: DataFrame, *, totals: DataFrame, counts: DataFrame, nearest: DataFrame
) -> dict[str, DataFrame]:
    """Build every panel except the map from aggregated or filtered gold data.

    ``totals`` holds gold's band totals and ``counts`` its wait counts. ``nearest`` must contain at
    least the rows with the shortest waits.
    """
    return {
        "kpi": waits.summary(totals),
        "heatmap": maps.station_activity(totals, stations),
        "histogram": waits.histogram(counts),
        "busiest": waits.busiest_stations(totals),
        "shortest": waits.shortest_mean_waits(totals),
        "next": waits.next_arrivals(nearest),
    }


def write_panels(
    panels: Mapping[str, DataFrame],
    output_path: str,
    refreshed_at: datetime | None = None,
) -> None:
    """Overwrite each panel's table and record the refresh time in the ``refresh`` table.

    All tables are staged before any is swapped in, so a failed write leaves the previous refresh
    intact.
    """
    spark = next(iter(panels.values())).sparkSession
    refresh_time = lit(refreshed_at or datetime.now(timezone.utc))
    refresh_df = spark.range(1, numPartitions=1).select(
        refresh_time.alias("refreshed_at"),
        format_time_of_day(refresh_time).alias("updated_text"),
    )
    staged_tables = {
        StagedOverwrite(Location(spark, output_path) / name): df
        for name, df in {**panels, "refresh": refresh_df}.items()
    }
    run_concurrently(
        spark, (partial(table.write, df) for table, df in staged_tables.items())
    )
    for table in staged_tables:
        table.switch()
    log.info("refreshed %d panels in %s", len(panels), output_path)


def refresh_dashboard(
    gold: DataFrame,
    stations: DataFrame,
    output_path: str,
    refreshed_at: datetime | None = None,
) -> None:
    """Recompute all panels from a single version of gold.

    The five panels that need only aggregates share one scan. Every scan reads the files that were
    listed when ``gold`` was opened, so the panels are consistent with each other.
    """
    with temporary_folder(gold.sparkSession, "waits") as temp_dir:
        summaries, _ = write_and_reload(
            waits.all_summaries(gold), temp_dir, ["is_totals"]
        )
        totals = summaries.where("is_totals")
        counts = summaries.where("NOT is_totals")
        nearest = waits.filter_shortest_waits(gold, counts)
        panels = build_summary_panels(
            stations, totals=totals, counts=counts, nearest=nearest
        )
        write_panels(
            {"map": maps.map_points(gold, stations), **panels},
            output_path,
            refreshed_at,
        )


def read_panel_values(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the stored panels into one DataFrame of ``panel``, ``item`` and unrounded ``value``."""
    read_actions = (
        partial(spark.read.parquet, f"{output_path}/{name}") for name in PANELS
    )
    panels = dict(zip(PANELS, run_concurrently(spark, read_actions)))
    kpi_columns = ["arrivals", "stations", "avg_wait_min", "next_train_min"]
    panel_values = {
        "kpi": panels["kpi"].unpivot([], kpi_columns, "item", "value"),
        "map": panels["map"].groupBy("color").count(),
        "heatmap": panels["heatmap"].select("station", "arrivals"),
        "histogram": panels["histogram"].select("bin", "arrivals"),
        "busiest": panels["busiest"].select("station", "arrivals"),
        "shortest": panels["shortest"].select("station", minutes(col("avg_seconds"))),
        "next": panels["next"].select("position", minutes(col("seconds"))),
    }
    return union_all(
        df.toDF("item", "value").select(
            lit(panel).alias("panel"),
            col("item").cast("string"),
            col("value").cast("double"),
        )
        for panel, df in panel_values.items()
    )
