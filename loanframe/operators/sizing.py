"""Size-checked broadcasting and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest side, in bytes, that the library broadcasts to every executor. Lookup
# tables above it are joined with a shuffle instead.
BROADCAST_MAX_BYTES = 128 << 20


def table_bytes(df: DataFrame) -> int:
    """About how much memory the rows take: text by its length, other values as 8 bytes, 16 bytes a row."""
    width = F.lit(16)
    for field in df.schema.fields:
        width = width + (F.coalesce(F.octet_length(field.name), F.lit(0)) if isinstance(field.dataType, StringType) else 8)
    return df.agg(F.sum(width)).first()[0] or 0


def bounded_broadcast(df: DataFrame, size: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it takes at most ``BROADCAST_MAX_BYTES``.

    ``size`` may pass an upper bound already known; otherwise ``df`` is
    measured, so pass a materialized or cheap table. Beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join (with AQE's skew
    handling) instead.
    """
    return F.broadcast(df) if (table_bytes(df) if size is None else size) <= BROADCAST_MAX_BYTES else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Cuts the lineage so the result is computed once and a lost executor does
    not recompute the upstream plan. The folder is the shared
    ``spark.checkpoint.dir`` (see :func:`loanframe.session.checkpoint_root`).
    """
    from loanframe.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
