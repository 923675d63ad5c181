"""Latest record per task with bounded state: tasks expire after a quiet period.

The plain aggregation in ``operators.tasks.task_state`` keeps every task's
state forever, which is what a complete history needs.  A service that only
asks about recent tasks can bound its state instead: each task's state is
dropped once the event-time watermark passes its last write plus ``ttl``.
Records are carried as JSON text through the stateful step, so the state per
task is one record, its write time and the fingerprints of its distinct writes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lakewright.operators.tasks import TASK_RECORD_FIELDS

_STEP_OUTPUT = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("written_us", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("writes", T.LongType()),
])
_STATE = T.StructType([
    T.StructField("written_us", T.LongType()),
    T.StructField("not_pending", T.BooleanType()),
    T.StructField("record", T.StringType()),
    T.StructField("prints", T.StringType()),
])


def expiring_task_state(events: DataFrame, ttl: str = "48 hours", ttl_ms: int = 48 * 3_600_000) -> DataFrame:
    """Latest record per task from a stream of writes, forgetting tasks idle for ``ttl``.

    Same rule as ``task_state`` (newest ``written_at``, a non-PENDING record
    preferred on ties, ``writes`` counting distinct records) for every task
    still in state; writes arriving later than the watermark allows are
    dropped.  Emits a task's new state whenever it changes.
    """
    record = F.struct(*[F.col(c) for c in TASK_RECORD_FIELDS])
    prepared = events.withWatermark("written_at", ttl).select(
        "task_id", "written_at",
        F.unix_micros("written_at").alias("written_us"),
        (~F.coalesce(F.col("status.general_status") == F.lit("PENDING"), F.lit(False))).alias("not_pending"),
        F.to_json(record).alias("record"),
        F.sha2(F.to_json(F.struct(F.unix_micros("written_at").alias("at"), record)), 256).alias("fingerprint"),
    )

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        best = tuple(state.get[:3]) if state.exists else None
        prints = set(state.get[3].split(",")) if state.exists and state.get[3] else set()
        for pdf in batches:
            for written_us, not_pending, rec, fp in zip(pdf["written_us"], pdf["not_pending"], pdf["record"], pdf["fingerprint"]):
                cand = (int(written_us), bool(not_pending), rec)
                if best is None or cand > best:
                    best = cand
                prints.add(fp)
        state.update((best[0], best[1], best[2], ",".join(sorted(prints))))
        state.setTimeoutTimestamp(best[0] // 1000 + ttl_ms)
        yield pd.DataFrame({"task_id": [key[0]], "written_us": [best[0]], "record": [best[2]], "writes": [len(prints)]})

    stepped = prepared.groupBy("task_id").applyInPandasWithState(
        step, _STEP_OUTPUT, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    schema = events.select(*TASK_RECORD_FIELDS).schema
    parsed = stepped.withColumn("__r", F.from_json("record", schema))
    return parsed.select(
        "task_id", F.timestamp_micros("written_us").alias("written_at"),
        *[F.col(f"__r.{c}").alias(c) for c in TASK_RECORD_FIELDS], "writes",
    )
