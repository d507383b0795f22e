"""Joins of a large, possibly skewed table to a per-curve side table.

Positions are skewed on ``curve_id`` (one curve may carry a third of them), so
a plain sort-merge join on the curve would put that curve into one task. The
per-curve side (base curves, shocked curves, model rows) has a handful of rows
per curve, so it is broadcast when a count proves it small. Beyond the limit it
is replicated over salt buckets and the large side is spread over them by a
hash of its own key, which splits every hot curve across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "curvewise.broadcast.maxRows"
SALT_BUCKETS_CONF = "curvewise.salt.buckets"
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_SALT_BUCKETS = 64

_SALT = "_salt_bucket"


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def broadcast_rows(df: DataFrame) -> int:
    """Rows up to which the session broadcasts a small side."""
    return _conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)


def join_small_side(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    max_broadcast_rows: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` without shuffling ``big`` on a skewed key.

    ``small`` is counted; nothing stays persisted. Up to ``max_broadcast_rows`` rows it is
    broadcast; above that, each ``small`` row is replicated into
    ``salt_buckets`` copies and ``big`` rows pick one copy by a hash of
    ``salt_by``, so every ``big`` row still meets exactly one copy of each
    matching ``small`` row and the result is unchanged.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a small side: {how}")
    limit = max_broadcast_rows if max_broadcast_rows is not None else broadcast_rows(big)
    if small.count() <= limit:
        return big.join(F.broadcast(small), list(on), how)
    buckets = salt_buckets or _conf_int(big, SALT_BUCKETS_CONF, DEFAULT_SALT_BUCKETS)
    salted_big = big.withColumn(_SALT, F.pmod(F.xxhash64(*salt_by), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, _SALT], how).drop(_SALT)
