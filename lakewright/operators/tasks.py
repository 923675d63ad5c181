"""Detection tasks: admission, task ids, storage paths, task state and results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.time import epoch_stamp, utc_date

# Name-based UUID namespace for ISO OIDs (RFC 4122), as hex.
OID_NAMESPACE_HEX = "6ba7b8129dad11d180b400c04fd430c8"
# Queue whose name prefixes task-id names.
TASK_QUEUE = "ml_celery"
UPLOAD_ROOT = "/storages/upload/"
DRAW_ROOT = "/storages/object_detection/"
# Content types each endpoint admits.
PROCESS_TYPES = ["image/jpeg", "image/png"]
UPLOAD_DATA_TYPES = ["image/jpeg", "image/png", "image/jpg"]
UPLOAD_DATA_FIELDS = ["user_id", "cam_id", "time", "metadata"]

TASK_RECORD_FIELDS = ["status", "time", "upload_result", "detection_result", "detection_draw_url", "error"]


def uuid5(namespace_hex: str, name: Column) -> Column:
    """Name-based version-5 UUID text of ``name`` (UTF-8) in a namespace, lowercase 8-4-4-4-12."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    hex32 = F.substring(digest, 1, 32)
    variant = F.lower(F.hex(F.lit(8) + F.pmod(F.conv(F.substring(hex32, 17, 1), 16, 10).cast("int"), F.lit(4))))
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.concat(F.lit("5"), F.substring(hex32, 14, 3)),
        F.concat(variant, F.substring(hex32, 18, 3)),
        F.substring(hex32, 21, 12),
    )


def utc_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]+00:00`` of an instant in UTC; the fraction is left out when zero."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = F.pmod(micros, F.lit(1_000_000))
    day = utc_date(ts)
    tod = F.pmod(secs, F.lit(86_400))
    clock = F.format_string(
        "%s %02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"),
        F.floor(tod / 3600).cast("int"), F.floor(F.pmod(tod, F.lit(3600)) / 60).cast("int"), F.pmod(tod, F.lit(60)).cast("int"),
    )
    return F.concat(clock, F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit("")), F.lit("+00:00"))


def task_id(ts: Column, queue: str = TASK_QUEUE) -> Column:
    """Task id of a request received at ``ts``: UUIDv5 of ``<queue>_<time>`` in the OID namespace."""
    return uuid5(OID_NAMESPACE_HEX, F.concat(F.lit(f"{queue}_"), utc_time_text(ts)))


def dated_path(root: str, ts: Column, name: Column, suffix: str = ".JPEG") -> Column:
    """``<root><UTC yyyy-MM-dd of ts>/<name><suffix>``."""
    return F.concat(F.lit(root), F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("/"), name, F.lit(suffix))


def admit_uploads(uploads: DataFrame) -> DataFrame:
    """Admission of uploads by endpoint, content type and form fields.

    ``process`` accepts jpeg and png; ``upload_data`` also ``image/jpg`` and
    needs all four form fields.  Rejections carry ``unsupported_type`` (tested
    first) or ``missing_field``; accepted rows get a task id, an upload path
    and the upload start as epoch text.
    """
    ctype = F.col("content_type")
    is_process = F.col("endpoint") == F.lit("process")
    type_ok = F.when(is_process, ctype.isin(PROCESS_TYPES)).otherwise(ctype.isin(UPLOAD_DATA_TYPES))
    fields_ok = F.lit(True)
    for c in UPLOAD_DATA_FIELDS:
        fields_ok = fields_ok & F.col(c).isNotNull()
    reason = (
        F.when(~F.coalesce(type_ok, F.lit(False)), F.lit("unsupported_type"))
        .when(~is_process & ~fields_ok, F.lit("missing_field"))
    )
    tid = task_id(F.col("received_at"))
    accepted = reason.isNull()
    return uploads.select(
        "*",
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, tid).alias("task_id"),
        F.when(accepted, dated_path(UPLOAD_ROOT, F.col("received_at"), tid)).alias("upload_path"),
        F.when(accepted, epoch_stamp(F.col("received_at"))).alias("start_upload"),
    )


def pending_records(admitted: DataFrame) -> DataFrame:
    """The first record of every admitted detection task, in the layout of task writes: it is waiting."""
    waiting = admitted.filter(F.col("accepted") & (F.col("endpoint") == "process"))
    return _records(waiting, F.col("received_at"), general=F.lit("PENDING"), upload=F.lit("PENDING"), start_upload=F.col("start_upload"))


def final_records(results: DataFrame, tasks: DataFrame, finished: Column) -> DataFrame:
    """The last record of every task with a result, in the layout of task writes.

    ``results`` come from ``detection_results`` and ``tasks`` from ``admit_uploads``.  The record is written at
    ``finished``, or right after the task's upload if that is later, so it always follows the waiting one.
    """
    known = results.join(tasks.select("image_id", "received_at", "start_upload", "upload_path", "content_type"), "image_id")
    at = F.greatest(finished, F.timestamp_micros(F.unix_micros("received_at") + 1))
    return _records(
        known, at, general=F.col("status"), upload=F.lit("SUCCESS"), detection=F.col("status"),
        start_upload=F.col("start_upload"), end_detection=epoch_stamp(at), path=F.col("upload_path"),
        file_type=F.col("content_type"), result=F.col("results"), drawing=F.col("draw_path"), error=F.col("error"),
    )


def _records(rows: DataFrame, at: Column, **values: Column) -> DataFrame:
    def value(name: str, kind: str = "string") -> Column:
        return values.get(name, F.lit(None)).cast(kind)

    boxes = "array<struct<confidence_level:string,box:string,class_name:string>>"
    times = ("start_upload", "end_upload", "start_detection", "end_detection")
    return rows.select(
        "task_id", at.alias("written_at"),
        F.struct(*(value(v).alias(f"{v}_status") for v in ("general", "upload", "detection"))).alias("status"),
        F.struct(*(value(v).alias(v) for v in times)).alias("time"),
        F.struct(value("path").alias("path"), value("file_type").alias("file_type")).alias("upload_result"),
        value("result", boxes).alias("detection_result"), value("drawing").alias("detection_draw_url"), value("error").alias("error"),
    )


def task_state(events: DataFrame) -> DataFrame:
    """Latest record per task from its writes; works on a batch or a stream.

    The newest ``written_at`` wins; among records written at the same time a
    non-PENDING one is preferred.  ``writes`` counts distinct records, so
    re-deliveries count once.  In a stream the state per task is one record
    plus the hashes of its distinct records.
    """
    not_pending = ~F.coalesce(F.col("status.general_status") == F.lit("PENDING"), F.lit(False))
    record = F.struct(*[F.col(c) for c in TASK_RECORD_FIELDS])
    fingerprint = F.sha2(F.to_json(F.struct(F.unix_micros("written_at").alias("at"), record)), 256)
    best = F.struct(F.col("written_at").alias("written_at"), not_pending.alias("np"), record.alias("r"))
    agg = events.groupBy("task_id").agg(
        F.max(best).alias("best"), F.collect_set(fingerprint).alias("__prints")
    )
    return agg.select(
        "task_id", F.col("best.written_at").alias("written_at"),
        *[F.col(f"best.r.{c}").alias(c) for c in TASK_RECORD_FIELDS],
        F.size("__prints").cast("long").alias("writes"),
    )


def task_status_lookup(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Answer each requested id with its task's statuses, or ``not found``; ids match exactly."""
    s = state.select(
        F.col("task_id").alias("__tid"),
        F.col("status.general_status").alias("general_status"),
        F.col("status.upload_status").alias("upload_status"),
        F.col("status.detection_status").alias("detection_status"),
    )
    j = requests.join(s, requests["id"] == s["__tid"], "left")
    found = F.col("__tid").isNotNull()
    return j.select(
        "id", found.alias("found"), "general_status", "upload_status", "detection_status",
        F.when(found, F.lit(None).cast("string")).otherwise(F.lit("not found")).alias("message"),
    )


def epoch_text_seconds(text: Column) -> Column:
    """Epoch seconds in text (whole or fractional) as a double; NULL when unreadable."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def detection_results(tasks: DataFrame, decoded: DataFrame, labelled: DataFrame) -> DataFrame:
    """Final task result per admitted image.

    SUCCESS when the image decodes and every accepted box has a known class,
    with boxes in rank order (NULL list when none); otherwise FAILED with an
    error.  ``tasks`` has ``image_id, task_id, received_at``; ``labelled`` has
    accepted boxes with ``rank, score, box, class_name, class_id, known``.
    """
    per_image = labelled.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank",
            F.col("score").cast("string").alias("confidence_level"),
            "box", "class_name",
        ))).alias("__items"),
        F.min(F.when(~F.col("known"), F.col("class_id"))).alias("__unknown"),
    )
    dec = decoded.select("image_id", "ok", F.col("error").alias("__decode_error"))
    j = tasks.join(dec, "image_id", "left").join(per_image, "image_id", "left")
    decoded_ok = F.coalesce(F.col("ok"), F.lit(False))
    error = (
        F.when(~decoded_ok, F.concat(F.lit("image could not be decoded: "),
                                     F.coalesce(F.col("__decode_error"), F.lit("missing"))))
        .when(F.col("__unknown").isNotNull(), F.concat(F.lit("unknown class id "), F.col("__unknown").cast("string")))
    )
    results = F.transform("__items", lambda x: x.dropFields("rank"))
    return j.select(
        "image_id", "task_id",
        F.when(error.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(error.isNull(), results).alias("results"),
        dated_path(DRAW_ROOT, F.col("received_at"), F.col("task_id")).alias("draw_path"),
        error.alias("error"),
    )
