"""Time-window page counts: tumbling, sliding and gap-filled series.

Windows are aligned to whole multiples of their slide since 1970-01-01 UTC and
stamped with their end, so a hit at ``t`` belongs to the window with
``interval_time - length <= t < interval_time``.  The same functions run on a
batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 5


def _seconds(n: int) -> str:
    return f"{n} seconds"


def windowed_visits(
    hits: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    time_col: str = "starttime",
    watermark: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Hits per page per tumbling window, as ``url, interval_time, visits``.

    The grouping key pairs the page with the window, so a page with a large
    share of traffic still spreads over many keys; the count is combined on
    the map side before the shuffle.  ``watermark`` bounds state when the
    input is a stream; ``time_col="kafka_time"`` counts by arrival instead of
    event time, which gives processing-time semantics reproducibly.  Columns in
    ``by`` split the counts further.
    """
    src = hits.withWatermark(time_col, watermark) if watermark else hits
    counts = src.groupBy("url", F.window(time_col, _seconds(window_seconds)).alias("w"), *by).agg(
        F.count(F.lit(1)).alias("visits")
    )
    return counts.select("url", F.col("w.end").alias("interval_time"), *by, "visits")


def sliding_visits(
    hits: DataFrame,
    length_seconds: int = 60,
    slide_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Hits per page in windows of ``length_seconds`` advancing by ``slide_seconds``.

    Counts are first combined into slide-sized tumbling windows, and only
    those much smaller partial counts fan out to the ``length / slide``
    windows that contain them, so the expansion never touches raw hits.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    fan_out = length_seconds // slide_seconds
    steps = windowed_visits(hits, slide_seconds)
    shifted = steps.select(
        "url",
        F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("k"),
        "interval_time",
        "visits",
    ).withColumn(
        "interval_time",
        F.timestamp_add("SECOND", F.col("k") * slide_seconds, F.col("interval_time")),
    )
    return shifted.groupBy("url", "interval_time").agg(F.sum("visits").cast("bigint").alias("visits"))


def count_gaps(series: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``empty``: the windows without a row that follow before the page's next row.

    A page's ordered rows number at most its time span in windows, whatever
    its traffic.
    """
    nxt = F.lead("interval_time").over(Window.partitionBy("url").orderBy("interval_time"))
    steps = F.floor((F.unix_seconds(nxt) - F.unix_seconds("interval_time")) / F.lit(window_seconds))
    return series.withColumn("empty", F.greatest(F.coalesce(steps, F.lit(0)) - 1, F.lit(0)))


def fill_gaps(series: DataFrame, window_seconds: int = WINDOW_SECONDS, chunk_windows: int = 720) -> DataFrame:
    """Turn ``empty`` into rows with zero ``visits``; other columns are repeated.

    ``after`` counts the windows since the row that was there, 0 for that row.
    A long gap is filled in two levels, chunks of ``chunk_windows`` windows and
    then the windows inside each chunk, so no single array grows with the
    length of a gap.
    """
    first = F.col("_chunk") * chunk_windows
    last = F.least(F.col("empty"), first + F.lit(chunk_windows - 1))
    rows = (
        series.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("empty") / chunk_windows))))
        .withColumn("after", F.explode(F.sequence(first, last)))
        .drop("_chunk", "empty")
    )
    step = F.lit(window_seconds * 1_000_000).cast("bigint")
    return rows.withColumns(
        {
            "interval_time": F.timestamp_micros(F.unix_micros("interval_time") + F.col("after") * step),
            "visits": F.when(F.col("after") == 0, F.col("visits")).otherwise(F.lit(0)).cast("bigint"),
        }
    )


def empty_windows(series: DataFrame, window_seconds: int = WINDOW_SECONDS, chunk_windows: int = 720) -> DataFrame:
    """Only the rows that ``fill_gaps`` adds.

    Apart from the counts they have few distinct pages in a row, which
    columnar files store in much less space.
    """
    return fill_gaps(series.where(F.col("empty") > 0), window_seconds, chunk_windows).where(F.col("after") > 0)


def dense_series(
    counts: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    chunk_windows: int = 720,
) -> DataFrame:
    """Fill each page's series with zero rows between its first and last window.

    Only the counts are shuffled (by page, for the ordering); the zero rows
    are generated after the shuffle.  They outnumber the counts many times, so
    the pages are dealt over a fixed number of partitions: Spark would join
    partitions by the size of their counts, and leave the zero rows to a few tasks.
    """
    rows = counts.select("url", "interval_time", F.col("visits").cast("bigint").alias("visits"))
    pages = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "url")
    return rows.unionByName(empty_windows(count_gaps(pages, window_seconds), window_seconds, chunk_windows).drop("after"))


def ewma_series(
    series: DataFrame,
    alpha: float = 0.2,
    window_seconds: int = WINDOW_SECONDS,
    block_windows: int = 720,
) -> DataFrame:
    """Exponentially weighted moving average of each page's series, at its rows.

    ``ewma`` starts at the first count and then follows
    ``alpha * visits + (1 - alpha) * previous`` from window to window.  Windows
    without a row count as zero visits, so the result is the same for a series
    with zero rows and for one without.  Stamps lie on the epoch-aligned grid.

    The recurrence is solved exactly in two levels.  Inside a block of
    ``block_windows`` windows it is a prefix sum of counts scaled by powers of
    ``1 - alpha``, a running-sum window over (page, block), so even the
    busiest page spreads over many tasks.  Across blocks only one value per
    block is carried, folded in order per page; that array grows with the
    time span, not with traffic.  The powers stay within double range for
    blocks of up to a few thousand windows.
    """
    keep = 1.0 - alpha
    # Blocks are aligned to the epoch, so a row's block and its place in it
    # follow from its stamp alone.
    index = F.floor(F.unix_seconds("interval_time") / F.lit(window_seconds))
    rows = (
        series.withColumn("_b", F.floor(index / block_windows))
        .withColumn("_j", index - F.col("_b") * block_windows)
    )
    scaled = F.lit(alpha) * F.col("visits") * F.pow(F.lit(keep), -F.col("_j"))
    in_block = Window.partitionBy("url", "_b").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.pow(F.lit(keep), F.col("_j")) * F.sum(scaled).over(in_block))

    # Per block: its first and last window, first count and value at its end.
    # Folding the blocks in order gives the average each block starts from and
    # the window that had it: the block before's last, or for the first block
    # the first count one window earlier (so the first row's average is its
    # own count).
    ends = local.groupBy("url", "_b").agg(
        F.max_by("_local", "_j").alias("_end"),
        (F.col("_b") * block_windows + F.min("_j")).alias("_first"),
        (F.col("_b") * block_windows + F.max("_j")).alias("_last"),
        F.min_by("visits", "_j").cast("double").alias("_x0"),
    )
    blocks = ends.groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("_b", "_first", "_last", "_x0", "_end"))).alias("_bs")
    )
    out_type = "array<struct<_b:bigint,_from:bigint,_in:double>>"
    start = F.struct(
        F.col("_bs")[0]["_x0"].alias("e"), (F.col("_bs")[0]["_first"] - 1).alias("at"), F.array().cast(out_type).alias("out")
    )
    folded = blocks.select(
        "url",
        F.explode(
            F.aggregate(
                "_bs",
                start,
                lambda acc, x: F.struct(
                    (F.pow(F.lit(keep), x["_last"] - acc["at"]) * acc["e"] + x["_end"]).alias("e"),
                    x["_last"].alias("at"),
                    F.array_append(
                        acc["out"],
                        F.struct(x["_b"].alias("_b"), acc["at"].alias("_from"), acc["e"].alias("_in")),
                    ).alias("out"),
                ),
                lambda acc: acc["out"],
            )
        ).alias("_p"),
    ).select("url", "_p._b", "_p._from", "_p._in")
    carried = F.pow(F.lit(keep), F.col("_b") * block_windows + F.col("_j") - F.col("_from")) * F.col("_in")
    return local.join(folded, ["url", "_b"]).select(*series.columns, (F.col("_local") + carried).alias("ewma"))


def ranked_newest_first(df: DataFrame, time_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank each page's rows from its newest ``time_col`` (1) to its oldest."""
    w = Window.partitionBy("url").orderBy(F.col(time_col).desc())
    return df.withColumn(rank_col, F.row_number().over(w))
