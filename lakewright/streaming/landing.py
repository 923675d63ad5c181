"""Landing streams: exactly-once Parquet lakes with a per-batch audit."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

AUDIT_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("landed_rows", T.LongType()),
])


@dataclass
class Landing:
    """A started landing stream and where it writes."""

    query: StreamingQuery
    path: str
    checkpoint: str
    audit_path: str | None = None


def land_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    name: str = "landing",
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append every micro-batch of ``df`` to the Parquet lake at ``path``.

    Spark's file sink commits each batch in the lake's own log, so a restart on
    the same ``checkpoint`` neither repeats nor loses rows; readers that go
    through the log see only committed batches.  Each batch's row count is
    observed under ``name`` and shows up in the query progress.
    """
    observed = df.observe(name, F.count(F.lit(1)).alias("rows"))
    writer = (
        observed.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    counts = BatchCounts({name})
    df.sparkSession.streams.addListener(counts)
    query = writer.start()
    _COUNTS[str(query.runId)] = counts
    return query


class BatchCounts(StreamingQueryListener):
    """Collects ``(query name, run id, batch id, input rows, landed rows)`` for every micro-batch.

    Register it with ``spark.streams.addListener`` before starting queries;
    the observed metric ``name`` of each query supplies the landed rows.
    Unlike a query's recent progress, it keeps every batch.
    """

    def __init__(self, names: set[str] | None = None):
        self.names = names
        self.rows: list[tuple[str, str, int, int, int]] = []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        for name, metrics in (p.observedMetrics or {}).items():
            if self.names is None or name in self.names:
                self.rows.append((name, str(p.runId), int(p.batchId), int(p.numInputRows), int(metrics["rows"])))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def write(self, spark: SparkSession, audit_path: str) -> None:
        """Append the collected counts to an audit table and start collecting afresh."""
        rows, self.rows = self.rows, []
        if rows:
            spark.createDataFrame(rows, AUDIT_SCHEMA).write.mode("append").parquet(audit_path)


#: What each landing stream of this process has counted, by run.
_COUNTS: dict[str, BatchCounts] = {}


def record_batch_counts(spark: SparkSession, query: StreamingQuery, audit_path: str, wait: float = 60) -> None:
    """Append the row counts of every batch of a finished landing stream to an audit table.

    Progress reaches listeners a little later than the query ends, so this waits for the last batch's.
    """
    run, last = str(query.runId), query.lastProgress
    counts, deadline = _COUNTS.pop(run), time.monotonic() + wait
    while last is not None and not any(r[1] == run and r[2] >= last.batchId for r in counts.rows):
        if not last.observedMetrics:
            break  # a trigger that found no data
        if time.monotonic() > deadline:
            raise TimeoutError(f"no progress of batch {last.batchId} arrived for the audit")
        time.sleep(0.05)
    spark.streams.removeListener(counts)
    counts.rows = [r for r in counts.rows if r[1] == run]
    counts.write(spark, audit_path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
