"""Time-band joins: pair rows of one key whose event times lie within a distance.

A range condition alone gives Spark a join on the key only, so a hot key would meet
every row of its other side in one task. We add an equi-join on a time bucket narrower
than the band: the left row's bucket must equal one of the buckets the right row's band
overlaps (the right side, the small one here, is copied to each). Each pair still
matches through exactly one copy, so no pair is duplicated, and a hot key spreads over
its buckets; AQE can split a bucket that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              within_seconds: int, how: str = "inner", bucket_seconds: int | None = None) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``key`` and |right_ts - left_ts| <= within.

    ``how`` is ``inner`` or ``left`` (left rows without a partner kept once, right columns
    null). Buckets default to a twelfth of the band, so one key's left rows spread over
    many join tasks; each right row is copied to the buckets its band overlaps. Column
    names of the two sides must not clash except for ``key``.
    """
    bucket = bucket_seconds or max(1, within_seconds // 12)
    reach = -(-within_seconds // bucket)  # buckets the band may span on either side
    width = bucket * 1_000_000
    lb = left.withColumn("_band", F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width)).cast("bigint"))
    rb = (right.withColumn("_rbucket", F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width)).cast("bigint"))
          .withColumn("_band", F.explode(F.sequence(F.col("_rbucket") - reach, F.col("_rbucket") + reach)))
          .drop("_rbucket"))
    within = F.expr(f"INTERVAL {within_seconds} SECONDS")
    cond = ((lb[key] == rb[key]) & (lb["_band"] == rb["_band"])
            & (rb[right_ts] >= lb[left_ts] - within) & (rb[right_ts] <= lb[left_ts] + within))
    joined = lb.join(rb, cond, how)
    return joined.select(lb[key], *[lb[c] for c in left.columns if c != key],
                         *[rb[c] for c in right.columns if c != key])
