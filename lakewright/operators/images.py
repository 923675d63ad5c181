"""Image jobs: decode uploads to RGB arrays, crop detections, resize, and run a detector.

Pixel work runs in Arrow batches on the executors (``mapInArrow``); only the
columns a step needs are shipped to Python, and image bytes are dropped before
any shuffle that needs only boxes.  A bad image yields an error on its own row
and never fails the task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakewright.functions.png import decode_png, image_kind

# Decoded pixels are large; Arrow output batches are flushed at about this size.
MAX_OUTPUT_BATCH_BYTES = 64 * 1024 * 1024


class _Chunks:
    """Collects output rows column-wise and hands out Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema, max_bytes: int = MAX_OUTPUT_BATCH_BYTES):
        self.schema = schema
        self.max_bytes = max_bytes
        self._reset()

    def _reset(self) -> None:
        self.cols = {f.name: [] for f in self.schema}
        self.size = 0

    def add(self, row: dict, nbytes: int = 0) -> pa.RecordBatch | None:
        for name in self.cols:
            self.cols[name].append(row.get(name))
        self.size += nbytes + 64
        return self.flush() if self.size >= self.max_bytes else None

    def flush(self) -> pa.RecordBatch | None:
        if not next(iter(self.cols.values())):
            return None
        batch = pa.RecordBatch.from_pydict(self.cols, schema=self.schema)
        self._reset()
        return batch


DECODED_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _decode_any(data: bytes | None) -> tuple[int, int, bytes]:
    kind = image_kind(data)
    if kind == "png":
        return decode_png(data)
    if kind == "jpeg":
        try:
            import io

            from PIL import Image
        except ImportError:
            raise ValueError("JPEG decoding needs Pillow, which is not installed") from None
        with Image.open(io.BytesIO(data)) as img:
            rgb = img.convert("RGB")
            return rgb.height, rgb.width, rgb.tobytes()
    raise ValueError("empty content" if not data else "not a PNG or JPEG image")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Chunks(to_arrow_schema(DECODED_SCHEMA))
    for batch in batches:
        for image_id, data in zip(batch.column("image_id").to_pylist(), batch.column("content").to_pylist()):
            try:
                h, w, rgb = _decode_any(data)
                row = {"image_id": image_id, "ok": True, "height": h, "width": w, "pixels": rgb}
            except Exception as exc:
                rgb = b""
                row = {"image_id": image_id, "ok": False, "error": str(exc) or type(exc).__name__}
            ready = out.add(row, len(rgb))
            if ready is not None:
                yield ready
    last = out.flush()
    if last is not None:
        yield last


def decode_images(uploads: DataFrame) -> DataFrame:
    """Decode ``content`` (PNG, or JPEG when Pillow is present) judged by its bytes.

    One row per upload: ``image_id, ok, height, width, pixels, error``, with
    pixels as ``height x width x 3`` RGB bytes, rows top to bottom.
    """
    return uploads.select("image_id", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


CROP_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("crop_height", T.IntegerType()),
    T.StructField("crop_width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])


def _crop_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Chunks(to_arrow_schema(CROP_SCHEMA))
    for batch in batches:
        for row in batch.to_pylist():
            try:
                h, w, rgb = _decode_any(row["content"])
            except Exception:
                continue
            img = np.frombuffer(rgb, dtype=np.uint8).reshape(h, w, 3)
            for b in row["boxes"]:
                y0, y1 = min(max(b["px_ymin"], 0), h), min(max(b["px_ymax"], 0), h)
                x0, x1 = min(max(b["px_xmin"], 0), w), min(max(b["px_xmax"], 0), w)
                crop = np.ascontiguousarray(img[y0:y1, x0:x1])
                ready = out.add({
                    "image_id": row["image_id"], "idx": b["idx"], "crop_height": int(crop.shape[0]),
                    "crop_width": int(crop.shape[1]), "pixels": crop.tobytes(),
                }, crop.nbytes)
                if ready is not None:
                    yield ready
    last = out.flush()
    if last is not None:
        yield last


def crop_detections(uploads: DataFrame, pixel_boxes: DataFrame) -> DataFrame:
    """One crop per pixel box: rows ``[px_ymin, px_ymax)`` and columns ``[px_xmin, px_xmax)``.

    Bounds are clamped to the image first; an empty crop has size 0.  Boxes
    are grouped per image (at most the detector's box limit) and joined to the
    compressed upload bytes, which travel once per image and are decoded
    where the crops are cut, so decoded pixels never cross the network.
    Images that do not decode give no crops.
    """
    boxes = pixel_boxes.groupBy("image_id").agg(
        F.collect_list(F.struct("idx", "px_ymin", "px_xmin", "px_ymax", "px_xmax")).alias("boxes")
    )
    return uploads.select("image_id", "content").join(boxes, "image_id").mapInArrow(_crop_batches, CROP_SCHEMA)


RESIZED_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("true_height", T.IntegerType()),
    T.StructField("true_width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])


def nearest_indices(src: int, dst: int) -> np.ndarray:
    """Source index of every output position for a nearest-neighbour resize with aligned corners."""
    if dst == 1:
        return np.zeros(1, dtype=np.int64)
    scale = (src - 1) / (dst - 1)
    return np.minimum(np.floor(np.arange(dst) * scale + 0.5).astype(np.int64), src - 1)


def resize_pixels(img: np.ndarray, height: int, width: int, keep_aspect: bool, pad: bool):
    """Resize ``img``; returns ``(pixels, true_height, true_width)``."""
    h, w = img.shape[:2]
    if keep_aspect:
        scale = min(height / h, width / w)
        th, tw = max(1, int(round(h * scale))), max(1, int(round(w * scale)))
    else:
        th, tw = height, width
    out = img[nearest_indices(h, th)][:, nearest_indices(w, tw)]
    if keep_aspect and pad:
        canvas = np.zeros((height, width, 3), dtype=np.uint8)
        canvas[:th, :tw] = out
        out = canvas
    return out, th, tw


def resize_images(decoded: DataFrame, height: int, width: int, keep_aspect: bool = False,
                  pad: bool = True) -> DataFrame:
    """Nearest-neighbour resize with aligned corners of every decoded image.

    With ``keep_aspect`` the image is scaled to fit inside ``height x width``
    and, with ``pad``, zero-padded at the bottom and right to the full size.
    ``true_height`` and ``true_width`` give the size of the image content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Chunks(to_arrow_schema(RESIZED_SCHEMA))
        for batch in batches:
            for row in batch.to_pylist():
                img = np.frombuffer(row["pixels"], dtype=np.uint8).reshape(row["height"], row["width"], 3)
                px, th, tw = resize_pixels(img, height, width, keep_aspect, pad)
                px = np.ascontiguousarray(px)
                ready = out.add({
                    "image_id": row["image_id"], "height": int(px.shape[0]), "width": int(px.shape[1]),
                    "true_height": th, "true_width": tw, "pixels": px.tobytes(),
                }, px.nbytes)
                if ready is not None:
                    yield ready
        last = out.flush()
        if last is not None:
            yield last

    images = decoded.filter(F.col("ok")).select("image_id", "height", "width", "pixels")
    return images.mapInArrow(run, RESIZED_SCHEMA)


DETECTION_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("class_id", T.LongType()),
])



def _worker_models() -> dict:
    """Models loaded by this Python worker process, kept across tasks."""
    cache = getattr(sys, "_lakewright_models", None)
    if cache is None:
        cache = {}
        sys._lakewright_models = cache
    return cache


def batch_inference(decoded: DataFrame, load_model: Callable[[], object], model_key: str,
                    channel_order: str = "RGB") -> DataFrame:
    """Run a detector over decoded images, loading the model once per Python worker.

    ``load_model()`` returns an object whose ``predict(image)`` takes one
    ``height x width x 3`` uint8 array and returns ``(boxes, classes, scores,
    num_detections)`` with boxes as normalised ``(ymin, xmin, ymax, xmax)``
    rows; the first ``num_detections`` become rows, ``idx`` in output order.
    Models are cached per worker under ``model_key``.  ``channel_order`` BGR
    swaps channels for models trained on BGR input.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _worker_models()
        model = models.get(model_key)
        if model is None:
            model = models[model_key] = load_model()
        for batch in batches:
            out = {f.name: [] for f in DETECTION_SCHEMA.fields}
            for row in batch.to_pylist():
                img = np.frombuffer(row["pixels"], dtype=np.uint8).reshape(row["height"], row["width"], 3)
                if channel_order == "BGR":
                    img = img[:, :, ::-1]
                boxes, classes, scores, n = model.predict(img)
                for i in range(int(n)):
                    out["image_id"].append(row["image_id"])
                    out["idx"].append(i)
                    for j, c in enumerate(("ymin", "xmin", "ymax", "xmax")):
                        out[c].append(float(boxes[i][j]))
                    out["score"].append(float(scores[i]))
                    out["class_id"].append(int(classes[i]))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("image_id", pa.int64()), ("idx", pa.int32()), ("ymin", pa.float64()), ("xmin", pa.float64()),
                ("ymax", pa.float64()), ("xmax", pa.float64()), ("score", pa.float64()), ("class_id", pa.int64()),
            ]))

    images = decoded.filter(F.col("ok")).select("image_id", "height", "width", "pixels")
    return images.mapInArrow(run, DETECTION_SCHEMA)
