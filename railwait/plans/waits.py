"""Dashboard KPIs, histograms and rankings.

Every view accepts gold rows. Most also accept pre-aggregated input, where ``arrivals`` is the
source row count: :func:`wait_counts` for histograms, and :func:`band_totals` for KPIs and station
rankings. This lets the batch refresh and the live views share one definition.

Rows with a null station count towards totals, but not as a station. Ties are broken by name,
ascending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    grouping,
    least,
    lit,
    when,
)

from railwait.functions.display import format_count, format_minutes, round_to_tenths
from railwait.functions.numbers import floor_div, truncating_div
from railwait.functions.waits import band_color, minutes
from railwait.operators.ordering import top_rows
from railwait.operators.projection import filter_not_null


def with_summary_columns(gold: DataFrame) -> DataFrame:
    """Add ``arrivals`` and ``total_seconds`` unless the input is already aggregated."""
    if "arrivals" in gold.columns:
        return gold
    total_seconds = col("seconds").cast("double")
    return gold.withColumns(
        {"arrivals": lit(1).cast("bigint"), "total_seconds": total_seconds}
    )


def mean_seconds() -> Column:
    """Return the mean wait aggregate expression for :func:`with_summary_columns` output."""
    return F.sum("total_seconds") / F.sum("arrivals")


def band_totals(gold: DataFrame) -> DataFrame:
    """Aggregate by station and proximity band; ``seconds`` is each group's minimum wait."""
    bands = with_summary_columns(gold).groupBy(
        "station", band_color(col("seconds")).alias("color")
    )
    return bands.agg(
        F.min("seconds").alias("seconds"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("total_seconds").alias("total_seconds"),
    ).drop("color")


def wait_counts(gold: DataFrame) -> DataFrame:
    """Count arrivals per distinct wait time."""
    return (
        with_summary_columns(gold)
        .groupBy("seconds")
        .agg(F.sum("arrivals").alias("arrivals"))
    )


def all_summaries(gold: DataFrame) -> DataFrame:
    """Compute band totals and wait counts in one scan, distinguished by ``is_totals``."""
    seconds = col("seconds")
    df = with_summary_columns(gold).withColumns(
        {"color": band_color(seconds), "wait": seconds}
    )
    grouped = df.groupingSets(
        [["station", "color"], ["wait"]], "station", "color", "wait"
    )
    return grouped.agg(
        F.min("seconds").alias("seconds"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("total_seconds").alias("total_seconds"),
        (grouping("wait") == 1).alias("is_totals"),
    ).drop("color", "wait")


def preview(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` gold rows, with the table's row count as ``total_records``."""
    return gold.limit(count).withColumn(
        "total_records", gold.agg(F.count("*")).scalar()
    )


def summary(gold: DataFrame) -> DataFrame:
    """Return a single row of KPIs, as numeric values and formatted strings."""
    kpis = with_summary_columns(gold).agg(
        coalesce(F.sum("arrivals"), lit(0)).alias("arrivals"),
        count_distinct("station").alias("stations"),
        minutes(mean_seconds()).alias("avg_wait_min"),
        minutes(F.min("seconds")).alias("next_train_min"),
    )
    return kpis.select(
        "*",
        format_minutes(col("avg_wait_min")).alias("avg_wait_text"),
        format_minutes(col("next_train_min")).alias("next_train_text"),
        format_count(col("arrivals")).alias("records_text"),
    )


def station_waits(gold: DataFrame) -> DataFrame:
    """Return the prediction count and mean wait per station."""
    station_rows = filter_not_null(with_summary_columns(gold), "station")
    return station_rows.groupBy("station").agg(
        F.sum("arrivals").alias("arrivals"), mean_seconds().alias("avg_seconds")
    )


def busiest_stations(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the stations with the most predictions."""
    counts = station_waits(gold).select("station", "arrivals")
    return top_rows(counts, [desc("arrivals"), "station"], count)


def shortest_mean_waits(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the stations with the lowest mean wait, ranked before rounding ``avg_minutes``."""
    means = station_waits(gold).select("station", "avg_seconds")
    shortest = top_rows(means, ["avg_seconds", "station"], count)
    return shortest.withColumn(
        "avg_minutes", round_to_tenths(minutes(col("avg_seconds")))
    )


def next_arrivals(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the shortest waits across the full history, without deduplicating rows."""
    order = ["seconds", asc_nulls_last("station"), asc_nulls_last("line_name")]
    shortest = top_rows(gold.select("station", "line_name", "seconds"), order, count)
    return shortest.withColumn("minutes", round_to_tenths(minutes(col("seconds"))))


def filter_shortest_waits(
    gold: DataFrame, counts: DataFrame, count: int = 10
) -> DataFrame:
    """Filter to candidates for :func:`next_arrivals`. The threshold lets scans skip most files."""
    max_seconds = counts.orderBy("seconds").limit(count).agg(F.max("seconds")).scalar()
    return gold.where(col("seconds") <= max_seconds)


def histogram(gold: DataFrame, bins: int = 30) -> DataFrame:
    """Return the non-empty equal-width bins from the minimum to the maximum wait, inclusive."""
    # Counts are never zero. The filter keeps both subplans identical so that they share one scan.
    counts = wait_counts(gold).where(col("arrivals") > 0)
    bounds = counts.agg(array(F.min("seconds"), F.max("seconds"))).scalar()

    # Decimal arithmetic keeps binning exact for any 64-bit wait and is cheap after aggregation.
    min_wait = col("extremes")[0].cast("decimal(20,0)")
    span = col("extremes")[1] - min_wait
    bin_index = when(span == 0, 0).otherwise(
        truncating_div((col("seconds") - min_wait) * bins, span)
    )
    binned = (
        counts.withColumn("extremes", bounds)
        .groupBy(least(bin_index, lit(bins - 1)).cast("int").alias("bin"), "extremes")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    return _with_bin_edges(binned, min_wait.cast("double"), span.cast("double"), bins)


def fixed_width_histogram(gold: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Return the non-empty fixed-width bins, aligned to zero. Outliers do not shift bin edges."""
    bin_index = floor_div(col("seconds"), width_seconds)
    binned = (
        with_summary_columns(gold)
        .groupBy(bin_index.alias("bin"))
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    return _with_bin_edges(binned, lit(0.0), lit(float(width_seconds)), 1)


def _with_bin_edges(
    binned: DataFrame, origin: Column, span: Column, bins_in_span: int
) -> DataFrame:
    def compute_edge(bin_index: Column) -> Column:
        return minutes(origin + bin_index * span / bins_in_span)

    bin_index = col("bin")
    return binned.select(
        "bin",
        compute_edge(bin_index).alias("lo_minutes"),
        compute_edge(bin_index + 1).alias("hi_minutes"),
        "arrivals",
    )
