"""Point-in-time (as-of) lookup: for each left row, the newest right row of the
same key stamped at or before it.

Spark has no as-of join operator, and joining every left row with every
earlier right row of its key would emit all pairs.  Instead both sides are
unioned and a running ``last(..., ignorenulls)`` window carries the newest
right value forward in time order.  To keep a busy key from landing in one
task, the window is partitioned by key *and* time bucket; a left row with no
right row earlier in its own bucket takes the newest right row of the
nearest earlier bucket, found by the same trick on per-bucket summaries,
whose size depends on the time span rather than on traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEFT = 1
_RIGHT = 0


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    values: list[str],
    bucket: str = "hour",
    prefix: str = "",
) -> DataFrame:
    """Left rows plus the ``values`` (and ``right_time``) of their as-of match.

    Output columns are all left columns, then ``prefix + right_time`` and
    ``prefix + v`` for each value, null when no right row of the same key is
    stamped at or before the left row's ``left_time``.  Ties in time go to
    the right row, so "at or before" is inclusive.
    """
    right_cols = [right_time] + [v for v in values if v != right_time]
    left_fields = left.columns
    lt = F.col(left_time)
    lrows = left.select(
        F.col(key).alias("_k"),
        F.date_trunc(bucket, lt).alias("_b"),
        lt.alias("_t"),
        F.lit(_LEFT).alias("_side"),
        F.struct(*[F.col(c) for c in left_fields]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*right_cols).alias("v")).schema["v"].dataType).alias("_v"),
    )
    rt = F.col(right_time)
    rrows = right.select(
        F.col(key).alias("_k"),
        F.date_trunc(bucket, rt).alias("_b"),
        rt.alias("_t"),
        F.lit(_RIGHT).alias("_side"),
        F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in right_cols]).alias("_v"),
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        lrows.unionByName(rrows)
        .withColumn("_m", F.last("_v", ignorenulls=True).over(in_bucket))
        .where(F.col("_side") == _LEFT)
        .select("_k", "_b", "_l", "_m")
    )

    # Newest right row of each bucket, carried forward to later buckets that
    # hold left rows; it answers the left rows without an in-bucket match.
    summaries = (
        rrows.groupBy("_k", "_b")
        .agg(F.max(F.struct("_t", "_v")).alias("_s"))
        .select("_k", "_b", F.lit(1).alias("_side"), F.col("_s._v").alias("_v"))
    )
    # Every bucket holding left rows asks for its carry.  Taking the buckets
    # from the left input rather than from the unmatched rows keeps the
    # ordered pass above from being computed a second time.
    needs = (
        lrows.select("_k", "_b")
        .distinct()
        .select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).cast(summaries.schema["_v"].dataType).alias("_v"))
    )
    # At equal buckets the need sorts first, so it only sees earlier buckets.
    earlier = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = (
        needs.unionByName(summaries)
        .withColumn("_c", F.last("_v", ignorenulls=True).over(earlier))
        .where(F.col("_side") == 0)
        .select("_k", "_b", "_c")
    )
    resolved = matched.join(carried, ["_k", "_b"], "left").select(
        "_l", F.coalesce(F.col("_m"), F.col("_c")).alias("_r")
    )
    return resolved.select(
        *[F.col(f"_l.{c}").alias(c) for c in left_fields],
        *[F.col(f"_r.{c}").alias(prefix + c) for c in right_cols],
    )
