"""Dashboard tables, updated incrementally as predictions arrive.

State scales with the size of the network rather than the length of the history, so a refresh
reads only the new rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from railwait.functions.json_text import integer_value, parse_object
from railwait.functions.waits import band_color, minutes
from railwait.jobs.dashboard import write_panels, build_summary_panels
from railwait.jobs.transform import FEED_RECORD_SCHEMA
from railwait.operators.ordering import with_ranks
from railwait.operators.projection import (
    union_all,
    filter_not_null,
    with_columns_no_pushdown,
)
from railwait.plans import waits
from railwait.plans.maps import filter_with_coordinates, map_points
from railwait.session import run_concurrently
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.gold import filter_valid_waits
from railwait.sources.merged import MergedTable
from railwait.sources.parquet import replace_parquet
from railwait.sources.scratch import materialize
from railwait.sources.topic import with_payload
from railwait.streaming.runner import LIVE_TRIGGER_INTERVAL, run_batches

SCOREBOARD_SCHEMA = (
    "scope string, station string, arrivals bigint, located_arrivals bigint, avg_wait_min double, "
    "next_train_min double, busy_rank int, wait_rank int"
)
MAP_BANDS_SCHEMA = "station string, color string, lat double, lon double, arrivals bigint, min_seconds bigint"
MARKERS_SCHEMA = (
    "station string, seconds bigint, lat double, lon double, size double, color string, "
    "band string, label string"
)

_BAND_TOTALS_SCHEMA = (
    "station string, seconds bigint, arrivals bigint, total_seconds double"
)
_WAIT_COUNTS_SCHEMA = "seconds bigint, arrivals bigint"
_NEXT_ARRIVALS_SCHEMA = "station string, line_name string, seconds bigint"


def compute_station_totals(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate totals per station, including one row for predictions with a null station."""
    totals_df = (
        waits.with_summary_columns(gold)
        .groupBy("station")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("total_seconds").alias("total"),
            F.min("seconds").alias("least"),
        )
    )
    located_arrivals = (
        when(isnotnull("lat"), col("arrivals")).otherwise(0).alias("located_arrivals")
    )
    return totals_df.join(filter_with_coordinates(stations), "station", "left").select(
        *totals_df.columns, located_arrivals
    )


def scoreboard(totals_df: DataFrame) -> DataFrame:
    """Rank the stations from :func:`compute_station_totals` and add a network-wide total row."""
    avg_wait = col("total") / col("arrivals")
    station = col("station")
    rank_orderings = {
        "busy_rank": [-col("arrivals"), station],
        "wait_rank": [avg_wait, station],
    }
    ranked_df = with_ranks(filter_not_null(totals_df, "station"), rank_orderings)
    network_df = totals_df.groupBy(lit("network").alias("scope")).agg(
        *(
            F.sum(name).alias(name)
            for name in ("arrivals", "located_arrivals", "total")
        ),
        F.min("least").alias("least"),
    )
    return union_all([ranked_df, network_df]).select(
        coalesce("scope", lit("station")).alias("scope"),
        "station",
        "arrivals",
        "located_arrivals",
        minutes(avg_wait).alias("avg_wait_min"),
        minutes(col("least")).alias("next_train_min"),
        col("busy_rank").cast("int"),
        col("wait_rank").cast("int"),
    )


def _select_next_arrivals(gold: DataFrame) -> DataFrame:
    return waits.next_arrivals(gold).select("station", "line_name", "seconds")


def marker_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the append-only table of live map markers. Each batch is committed atomically."""
    return AppendTable(spark, path, MARKERS_SCHEMA)


def live_map(
    predictions: DataFrame,
    stations: DataFrame,
    output: str,
    progress: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append a marker for each new geolocated prediction to :func:`marker_table`, exactly once."""
    markers = marker_table(predictions.sparkSession, output)

    def append_markers(gold: DataFrame, batch: Batch) -> None:
        markers.append(map_points(gold, stations), batch)

    gold = filter_valid_waits(predictions).select("station", "seconds")
    return run_batches(gold, append_markers, progress, every)


def live_views(
    predictions: DataFrame,
    stations: DataFrame,
    output: str,
    progress: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Keep every dashboard panel and the ``scoreboard`` up to date under ``output``.

    Each batch appends its markers to the map and is merged exactly once into three small summary
    tables stored with the checkpoint. The other panels are overwritten from those summaries.
    """
    spark = predictions.sparkSession
    totals_table = MergedTable(
        spark, f"{progress}/summaries/bands", _BAND_TOTALS_SCHEMA, waits.band_totals
    )
    counts_table = MergedTable(
        spark, f"{progress}/summaries/waits", _WAIT_COUNTS_SCHEMA, waits.wait_counts
    )
    next_arrivals_table = MergedTable(
        spark,
        f"{progress}/summaries/nearest",
        _NEXT_ARRIVALS_SCHEMA,
        _select_next_arrivals,
    )
    markers = marker_table(spark, f"{output}/map")

    def refresh(gold: DataFrame, batch: Batch) -> None:
        def update_totals_and_build_scoreboard() -> DataFrame:
            totals_table.apply(gold, batch)
            return scoreboard(
                materialize(compute_station_totals(totals_table.read(), stations))
            )

        steps = [
            update_totals_and_build_scoreboard,
            partial(counts_table.apply, gold, batch),
            partial(next_arrivals_table.apply, gold, batch),
            lambda: markers.append(map_points(gold, stations), batch),
        ]
        scoreboard_df, *_ = run_concurrently(spark, steps)
        panels = build_summary_panels(
            stations,
            totals=totals_table.read(),
            counts=counts_table.read(),
            nearest=next_arrivals_table.read(),
        )
        write_panels({"scoreboard": scoreboard_df, **panels}, output)

    gold = filter_valid_waits(predictions).select("station", "line_name", "seconds")
    return run_batches(waits.with_summary_columns(gold), refresh, progress, every)


def map_bands(
    messages: DataFrame,
    stations: DataFrame,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count the topic's predictions per geolocated station and band, ignoring other messages.

    State is kept only for stations with coordinates, so misspelled station names cannot grow it.
    """
    record = col("record")
    parsed_df = with_columns_no_pushdown(
        with_payload(messages), record=parse_object(col("payload"), FEED_RECORD_SCHEMA)
    ).select(
        record["stationName"].alias("station"),
        integer_value(record["timeToStation"]).alias("seconds"),
    )
    spark = messages.sparkSession
    totals_table = MergedTable(
        spark, f"{progress}/summaries/bands", _BAND_TOTALS_SCHEMA, waits.band_totals
    )

    def refresh(gold: DataFrame, batch: Batch) -> None:
        totals_table.apply(
            waits.band_totals(gold).join(
                filter_with_coordinates(stations), "station", "left_semi"
            ),
            batch,
        )
        bands_df = totals_table.read().join(
            filter_with_coordinates(stations), "station"
        )
        min_seconds = col("seconds")
        columns = [
            "station",
            band_color(min_seconds).alias("color"),
            "lat",
            "lon",
            "arrivals",
        ]
        replace_parquet(
            bands_df.select(*columns, min_seconds.alias("min_seconds")), output
        )

    return run_batches(
        filter_not_null(parsed_df, "station", "seconds"), refresh, progress, every
    )
