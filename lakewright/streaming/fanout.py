"""One stream, several outputs: good rows to a lake, bad rows to an error table.

Each output is its own streaming query into Spark's file sink, with its own
checkpoint, so every output holds each message exactly once across restarts
and no output is ever rewritten.  The price is that the shared upstream work
(decoding) runs once per output.  Row counts per batch go to an audit table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewright.streaming.landing import land_stream, record_batch_counts, run_to_end


def land_split(
    df: DataFrame,
    routes: Mapping[str, tuple[Column, Sequence[str | Column], str]],
    checkpoint_root: str,
    audit_path: str | None = None,
    *,
    available_now: bool = True,
    processing_time: str = "30 seconds",
) -> dict[str, StreamingQuery]:
    """Start one landing stream per output; ``routes`` maps a name to ``(condition, columns, path)``."""
    queries = {}
    for name, (cond, cols, path) in routes.items():
        queries[name] = land_stream(
            df.filter(cond).select(*cols), path, f"{checkpoint_root}/{name}", name=name,
            available_now=available_now, processing_time=processing_time,
        )
    return queries


def run_split_to_end(spark: SparkSession, queries: Mapping[str, StreamingQuery], audit_path: str | None = None) -> None:
    """Wait for every output stream to finish and record its per-batch counts."""
    for name, query in queries.items():
        run_to_end(query)
        if audit_path:
            record_batch_counts(spark, query, audit_path)
