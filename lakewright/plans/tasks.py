"""Detection-service task jobs: admission and storage of uploads, task state and results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.time import date_keys, utc_date
from lakewright.operators import detection, images, stats, tasks
from lakewright.plans import detection as det
from lakewright.sources.blobs import dated_blob_sink, read_blob_store
from lakewright.sources.streams import table_stream
from lakewright.sources.tables import parquet_append, read_table
from lakewright.streaming.landing import run_to_end
from lakewright.streaming.merge import current_rows, merge_changes_into
from lakewright.workspace import job_folder, run_folder


def admitted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.admit_uploads(read_table(spark, data_dir, "uploads"))


def store_uploads(spark: SparkSession, admitted: DataFrame) -> str:
    """Store accepted image bytes by UTC day under their upload path; return the store folder."""
    store = run_folder(spark, "stores/uploads")
    accepted = admitted.filter("accepted").select(
        F.col("upload_path").alias("path"), "content", "image_id",
        date_keys(F.col("received_at"))[0].alias("day"),
    )
    dated_blob_sink(accepted, store)
    return store


def task_writes(spark: SparkSession, data_dir: str) -> str:
    """Path of the table that every record of these uploads' tasks is appended to."""
    return f"{job_folder(spark, 'tables/task_writes', data_dir, 'uploads')}/table"


def upload_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit uploads, derive task ids and paths, store accepted images, record PENDING tasks."""
    admitted = admitted_uploads(spark, data_dir)
    store_uploads(spark, admitted)
    admitted.filter(~F.col("accepted")).select("image_id", "endpoint", "content_type", "reason").write.mode(
        "append"
    ).parquet(run_folder(spark, "reports/rejected_uploads"))
    parquet_append(tasks.pending_records(admitted), task_writes(spark, data_dir))
    return admitted.select("image_id", "accepted", "reason", "task_id", "upload_path", "start_upload")


def stored_image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back every file of the upload store with its path and length."""
    store = store_uploads(spark, admitted_uploads(spark, data_dir))
    return read_blob_store(spark, store)


def task_state_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream task writes into a current-state table of the latest record per task."""
    run = job_folder(spark, "state/task_current", data_dir, "task_events")
    state = tasks.task_state(table_stream(spark, data_dir, "task_events"))
    run_to_end(merge_changes_into(state, f"{run}/table", f"{run}/checkpoint", ["task_id"]))
    return current_rows(spark, f"{run}/table", ["task_id"], state.schema)


def current_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per task, computed over the whole task table."""
    return tasks.task_state(read_table(spark, data_dir, "task_events"))


def task_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status answers for every task id and its upper-case form."""
    ids = read_table(spark, data_dir, "task_events").select("task_id").distinct()
    requests = ids.select(F.col("task_id").alias("id")).union(ids.select(F.upper("task_id").alias("id"))).distinct()
    return tasks.task_status_lookup(requests, current_tasks(spark, data_dir))


def detection_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile detection time per day of successful tasks."""
    cur = current_tasks(spark, data_dir).filter(F.col("status.general_status") == "SUCCESS")
    start_upload = tasks.epoch_text_seconds(F.col("time.start_upload"))
    start = tasks.epoch_text_seconds(F.col("time.start_detection"))
    end = tasks.epoch_text_seconds(F.col("time.end_detection"))
    timed = cur.filter(start_upload.isNotNull() & start.isNotNull() & end.isNotNull()).select(
        utc_date(F.timestamp_micros(F.round(start_upload * 1_000_000).cast("long"))).alias("day"),
        (end - start).alias("latency"),
    )
    q = stats.approx_quantiles(timed, "day", "latency", [0.5, 0.95])
    return q.select("day", F.col("n").alias("tasks"), F.col("q0").alias("p50"), F.col("q1").alias("p95"))


def task_status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks per day of upload start and final general status."""
    cur = current_tasks(spark, data_dir)
    secs = tasks.epoch_text_seconds(F.col("time.start_upload"))
    day = utc_date(F.timestamp_micros(F.round(secs * 1_000_000).cast("long"))).alias("day")
    return cur.groupBy(day, F.col("status.general_status").alias("general_status")).agg(
        F.count(F.lit(1)).alias("tasks")
    )


def detection_task_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final result of every admitted detection task; one failing image fails only its task.

    Each result is also appended to the task writes, as the task's final record.
    """
    admitted = admitted_uploads(spark, data_dir).filter(F.col("accepted") & (F.col("endpoint") == "process"))
    task_rows = admitted.select("image_id", "task_id", "received_at")
    decoded = det.decoded_images(spark, data_dir).select("image_id", "ok", "height", "width", "error")
    sizes = decoded.filter("ok").select("image_id", "height", "width")
    boxes = detection.boxes_to_pixels(det.accepted_boxes(spark, data_dir), sizes)
    labelled = detection.label_lookup(boxes, det.categories(spark, data_dir))
    results = tasks.detection_results(task_rows, decoded, labelled)
    stored = run_folder(spark, "tables/task_results")
    results.write.parquet(stored)
    results = spark.read.schema(results.schema).parquet(stored)
    parquet_append(tasks.final_records(results, admitted, F.current_timestamp()), task_writes(spark, data_dir))
    return results


def detection_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit all uploads, analyse their images, and return the latest record of every task."""
    upload_admission(spark, data_dir)
    detection_task_results(spark, data_dir)
    return tasks.task_state(spark.read.parquet(task_writes(spark, data_dir)))


def detection_service_end_to_end(
    spark: SparkSession, data_dir: str, load_model: Callable[[], object], model_key: str
) -> DataFrame:
    """Admit, store, decode, detect, suppress, label and publish task results.

    Results and the annotations to draw on each analysed image (rectangles,
    captions and anchors, with the drawing's path) are written side by side;
    the results are returned.
    """
    admitted = admitted_uploads(spark, data_dir)
    store_uploads(spark, admitted)
    process = admitted.filter(F.col("accepted") & (F.col("endpoint") == "process"))
    decoded = images.decode_images(process.select("image_id", "content"))
    found = images.batch_inference(decoded, load_model, model_key)
    kept = detection.suppress_overlaps(found, det.IOU_LIMIT, det.SCORE_FLOOR, det.MAX_BOXES)
    sizes = decoded.filter("ok").select("image_id", "height", "width")
    labelled = detection.label_lookup(detection.boxes_to_pixels(kept, sizes), det.categories(spark, data_dir))
    results = tasks.detection_results(process.select("image_id", "task_id", "received_at"),
                                      decoded.select("image_id", "ok", "error"), labelled)
    run = run_folder(spark, "tables/service")
    results.write.parquet(f"{run}/results")
    drawings = labelled.join(process.select("image_id", "task_id", "received_at"), "image_id").select(
        "task_id", "image_id", "idx",
        F.col("px_xmin").alias("x1"), F.col("px_ymin").alias("y1"),
        F.col("px_xmax").alias("x2"), F.col("px_ymax").alias("y2"),
        F.col("class_name").alias("caption"),
        (F.col("px_xmin") + 5).alias("anchor_x"), (F.col("px_ymin") + 20).alias("anchor_y"),
        tasks.dated_path(tasks.DRAW_ROOT, F.col("received_at"), F.col("task_id")).alias("draw_path"),
    )
    drawings.write.parquet(f"{run}/annotations")
    return spark.read.parquet(f"{run}/results")


# DuckDB statements stating what the jobs return, used to test them.

UPLOAD_ADMISSION_SQL = """
WITH a AS (
  SELECT image_id, received_at, timezone('UTC', received_at) AS t,
         CASE WHEN NOT coalesce(CASE WHEN endpoint = 'process' THEN content_type IN ('image/jpeg', 'image/png')
                                     ELSE content_type IN ('image/jpeg', 'image/png', 'image/jpg') END, false)
                   THEN 'unsupported_type'
              WHEN endpoint IS DISTINCT FROM 'process'
                   AND (user_id IS NULL OR cam_id IS NULL OR "time" IS NULL OR metadata IS NULL)
                   THEN 'missing_field' END AS reason
  FROM uploads),
n AS (
  SELECT *, 'ml_celery_' || strftime(t, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN microsecond(t) % 1000000 <> 0
                    THEN '.' || lpad(CAST(microsecond(t) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            || '+00:00' AS name
  FROM a),
h AS (SELECT *, sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(name)) AS d FROM n),
i AS (
  SELECT *, substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
            || lower(printf('%x', 8 + (CAST('0x' || substr(d, 17, 1) AS INTEGER) % 4))) || substr(d, 18, 3)
            || '-' || substr(d, 21, 12) AS tid
  FROM h)
SELECT image_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN tid END AS task_id,
       CASE WHEN reason IS NULL THEN '/storages/upload/' || strftime(t, '%Y-%m-%d') || '/' || tid || '.JPEG' END
         AS upload_path,
       CASE WHEN reason IS NULL THEN CAST(epoch_us(received_at) // 1000000 AS VARCHAR) || '.'
            || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') END AS start_upload
FROM i
"""

STORED_IMAGES_SQL = f"""
WITH a AS ({UPLOAD_ADMISSION_SQL})
SELECT a.upload_path AS path, CAST(octet_length(arg_max(u.content, u.image_id)) AS BIGINT) AS length,
       arg_max(u.content, u.image_id) AS content
FROM a JOIN uploads u USING (image_id) WHERE a.accepted GROUP BY a.upload_path
"""

TASK_STATE_SQL = """
SELECT task_id, written_at, status, "time", upload_result, detection_result, detection_draw_url, error, writes FROM (
  SELECT *,
         row_number() OVER (PARTITION BY task_id ORDER BY written_at DESC,
                            (status.general_status IS DISTINCT FROM 'PENDING') DESC) AS rn,
         count(DISTINCT (written_at, status, "time", upload_result, detection_result, detection_draw_url, error))
           OVER (PARTITION BY task_id) AS writes
  FROM task_events) WHERE rn = 1
"""

TASK_STATUS_LOOKUP_SQL = f"""
WITH s AS ({TASK_STATE_SQL}),
r AS (SELECT DISTINCT id FROM (SELECT task_id AS id FROM task_events UNION ALL SELECT upper(task_id) FROM task_events))
SELECT r.id, s.task_id IS NOT NULL AS found, s.status.general_status AS general_status,
       s.status.upload_status AS upload_status, s.status.detection_status AS detection_status,
       CASE WHEN s.task_id IS NULL THEN 'not found' END AS message
FROM r LEFT JOIN s ON r.id = s.task_id
"""

TASK_DAILY_COUNTS_SQL = f"""
WITH s AS ({TASK_STATE_SQL})
SELECT CAST(timezone('UTC', make_timestamptz(CAST(round(TRY_CAST("time".start_upload AS DOUBLE) * 1000000) AS BIGINT)))
            AS DATE) AS day,
       status.general_status AS general_status, count(*) AS tasks
FROM s GROUP BY ALL
"""
