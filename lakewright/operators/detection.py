"""Detection post-processing: overlap suppression, pixel boxes, labels, captions and batches.

Boxes are normalised ``(ymin, xmin, ymax, xmax)`` rows keyed by ``(image_id,
idx)``.  Per-image work groups one image's candidates, whose number is bounded
by the detector's maximum detections per image (100 for the service's model),
so no group grows with the table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BOX_FIELDS = ["ymin", "xmin", "ymax", "xmax"]
CANDIDATE_COLUMNS = ["image_id", "idx", *BOX_FIELDS, "score", "class_id"]


ACCEPTED_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("idx", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in BOX_FIELDS],
    T.StructField("score", T.DoubleType()),
    T.StructField("class_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])


def _walk_sorted_images(kept: DataFrame, iou: float, k: int) -> DataFrame:
    """Greedy suppression as a streaming walk over candidates sorted within each image.

    Rows of one image are hash-partitioned together and sorted by score and
    ``idx``; the walk keeps only the accepted boxes (at most ``k``) in memory,
    so an image of any size is processed without holding its candidates, and
    Spark's sort spills to disk as needed.
    """
    ordered = kept.repartition("image_id").sortWithinPartitions("image_id", F.col("score").desc(), "idx")
    arrow_schema = to_arrow_schema(ACCEPTED_SCHEMA)

    def run(batches):
        current, acc = None, []
        for batch in batches:
            out = {f.name: [] for f in ACCEPTED_SCHEMA.fields}
            cols = {c: batch.column(c).to_pylist() for c in CANDIDATE_COLUMNS}
            for i in range(batch.num_rows):
                image = cols["image_id"][i]
                if image != current:
                    current, acc = image, []
                if len(acc) >= k:
                    continue
                box = (cols["ymin"][i], cols["xmin"][i], cols["ymax"][i], cols["xmax"][i])
                if any(box_overlap(a, box) > iou for a in acc):
                    continue
                acc.append(box)
                for c in CANDIDATE_COLUMNS:
                    out[c].append(cols[c][i])
                out["rank"].append(len(acc))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return ordered.select(*CANDIDATE_COLUMNS).mapInArrow(run, ACCEPTED_SCHEMA)


def _area(b) -> float:
    h, w = b[2] - b[0], b[3] - b[1]
    return h * w if h > 0 and w > 0 else 0.0


def box_overlap(a, b) -> float:
    """IoU of two ``(ymin, xmin, ymax, xmax)`` tuples; 0 when either box is empty."""
    ih = min(a[2], b[2]) - max(a[0], b[0])
    iw = min(a[3], b[3]) - max(a[1], b[1])
    inter = ih * iw if ih > 0 and iw > 0 else 0.0
    area_a, area_b = _area(a), _area(b)
    union = area_a + area_b - inter
    return inter / union if area_a > 0 and area_b > 0 and union > 0 else 0.0


def suppress_overlaps(candidates: DataFrame, iou: float = 0.4, score: float = 0.6, k: int = 100) -> DataFrame:
    """Greedy non-maximum suppression per image, across classes.

    Candidates scoring above ``score`` are walked by score descending, then
    ``idx`` ascending; a box is accepted unless its IoU with an already
    accepted box exceeds ``iou``, and the walk stops at ``k`` accepted.  A
    rejected box suppresses nothing, which is why this is a sequential walk
    rather than a self-join.  Output: accepted boxes with ``rank``, their
    1-based acceptance order.
    """
    kept = candidates.filter(F.col("score") > F.lit(score)).select(*CANDIDATE_COLUMNS)
    return _walk_sorted_images(kept, iou, k)


def boxes_to_pixels(boxes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Scale normalised boxes by their image's height and width, truncating toward zero.

    ``box`` prints the result x first: ``px_xmin,px_ymin,px_xmax,px_ymax``.
    Images missing from ``sizes`` give no rows.
    """
    j = boxes.join(sizes.select("image_id", "height", "width"), "image_id")
    px = {
        "px_ymin": (F.col("ymin") * F.col("height")).cast("int"),
        "px_xmin": (F.col("xmin") * F.col("width")).cast("int"),
        "px_ymax": (F.col("ymax") * F.col("height")).cast("int"),
        "px_xmax": (F.col("xmax") * F.col("width")).cast("int"),
    }
    out = j.select("*", *[v.alias(n) for n, v in px.items()])
    return out.withColumn("box", F.concat_ws(",", "px_xmin", "px_ymin", "px_xmax", "px_ymax"))


def box_centers(df: DataFrame) -> DataFrame:
    """Midpoint of every box, coordinates as given."""
    return df.select(
        "image_id", "idx",
        ((F.col("ymin") + F.col("ymax")) / 2).alias("center_y"),
        ((F.col("xmin") + F.col("xmax")) / 2).alias("center_x"),
    )


def category_table(items: DataFrame, max_id: int = 90) -> DataFrame:
    """Class id to display name for ids ``1..max_id``; the lowest position wins a repeated id.

    The display name is preferred over the name.  When ``items`` has no rows
    at all, ids ``1..max_id`` are named ``category_<id>``.
    """
    named = (
        items.filter((F.col("id") >= 1) & (F.col("id") <= max_id))
        .groupBy("id")
        .agg(F.min(F.struct("position", F.coalesce("display_name", "name").alias("label"))).alias("w"))
        .select(F.col("id").cast("int").alias("id"), F.col("w.label").alias("name"))
    )
    # One global count decides whether the generated names are needed; no join.
    defaults = (
        items.agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") == 0)
        .select(F.explode(F.sequence(F.lit(1), F.lit(max_id))).alias("id"))
        .select(F.col("id").cast("int").alias("id"), F.concat(F.lit("category_"), F.col("id")).alias("name"))
    )
    return named.unionByName(defaults)


def validate_categories(items: DataFrame) -> DataFrame:
    """One row per broken label-map rule: negative ids, id 0 not named background, repeated keypoint ids."""
    kp_ids = F.transform(F.coalesce(F.col("keypoints"), F.array()), lambda x: x["id"])
    checks = F.array(
        F.when(F.col("id") < 0, F.lit("negative_id")),
        F.when((F.col("id") == 0) & ~F.coalesce(F.col("name") == F.lit("background"), F.lit(False)),
               F.lit("id_zero_not_background")),
        F.when(F.size(F.array_distinct(kp_ids)) < F.size(kp_ids), F.lit("repeated_keypoint_id")),
    )
    return items.select("position", "id", F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("violation"))


def label_lookup(boxes: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach class names; unknown ids get ``N/A`` and ``known = false``.

    The category table has at most one row per id in a fixed id range, so it
    is broadcast.
    """
    cats = categories.select(F.col("id").alias("__id"), F.col("name").alias("__name"))
    j = boxes.join(F.broadcast(cats), boxes["class_id"] == cats["__id"], "left")
    return j.withColumns({
        "class_name": F.coalesce(F.col("__name"), F.lit("N/A")),
        "known": F.col("__id").isNotNull(),
    }).drop("__id", "__name")


def detections_by_class(candidates: DataFrame, num_classes: int = 90) -> DataFrame:
    """Per image and class ``1..num_classes``: boxes and scores in ``idx`` order, empty when none."""
    box = F.struct(*BOX_FIELDS)
    grouped = (
        candidates.filter((F.col("class_id") >= 1) & (F.col("class_id") <= num_classes))
        .groupBy("image_id", "class_id")
        .agg(F.array_sort(F.collect_list(F.struct("idx", box.alias("box"), "score"))).alias("items"))
    )
    grid = candidates.select("image_id").distinct().select(
        "image_id", F.explode(F.sequence(F.lit(1), F.lit(num_classes))).alias("class_id")
    ).withColumn("class_id", F.col("class_id").cast("long"))
    items = F.coalesce(F.col("items"), F.array().cast(grouped.schema["items"].dataType))
    return grid.join(grouped, ["image_id", "class_id"], "left").select(
        "image_id", "class_id",
        F.transform(items, lambda x: x["box"]).alias("boxes"),
        F.transform(items, lambda x: x["score"]).alias("scores"),
    )


def merge_box_captions(candidates: DataFrame, categories: DataFrame, min_score: float = 0.5,
                       max_boxes: int = 20) -> DataFrame:
    """Merge captions of identical boxes per image, walking candidates by ``idx``.

    A row counts when its score exceeds ``min_score``; the walk stops before
    the first row met once ``max_boxes`` distinct boxes are collected.  Each
    caption is ``<name>: <NN>%`` with ``NN`` the score in percent rounded half
    to even; unknown classes are named ``N/A``.
    """
    named = label_lookup(candidates.filter(F.col("score") > F.lit(min_score)), categories)
    box_key = [F.col(c) for c in BOX_FIELDS]
    first = F.row_number().over(Window.partitionBy("image_id", *box_key).orderBy("idx")) == 1
    walk = Window.partitionBy("image_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = named.withColumn("__first", first.cast("int"))
    flagged = flagged.withColumn("__seen_before", F.sum("__first").over(walk) - F.col("__first"))
    kept = flagged.filter(F.col("__seen_before") < max_boxes)
    caption = F.format_string("%s: %d%%", F.col("class_name"), F.bround(F.col("score") * 100, 0).cast("long"))
    return kept.groupBy("image_id", *BOX_FIELDS).agg(
        F.min("idx").alias("first_idx"),
        F.array_sort(F.collect_list(F.struct("idx", caption.alias("caption")))).alias("__caps"),
    ).select(
        "image_id", "first_idx", *BOX_FIELDS, F.transform("__caps", lambda x: x["caption"]).alias("captions")
    )


def fixed_length_batches(candidates: DataFrame, n: int = 50) -> DataFrame:
    """Per image, the first ``n`` candidates by ``idx`` as arrays padded at the end with zeros.

    Candidates past the first ``n`` of an image are dropped before the
    grouping shuffle (a per-task group limit), so a group never exceeds ``n``.
    """
    zero_box = F.struct(*[F.lit(0.0).alias(c) for c in BOX_FIELDS])
    first_n = Window.partitionBy("image_id").orderBy("idx")
    candidates = candidates.withColumn("__r", F.row_number().over(first_n)).filter(F.col("__r") <= n)
    grouped = candidates.groupBy("image_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("idx", F.struct(*BOX_FIELDS).alias("box"), "score", "class_id"))),
                1, n).alias("items")
    )
    pad = F.greatest(F.lit(n) - F.size("items"), F.lit(0))
    return grouped.select(
        "image_id",
        F.concat(F.transform("items", lambda x: x["box"]), F.array_repeat(zero_box, pad)).alias("boxes"),
        F.concat(F.transform("items", lambda x: x["score"]), F.array_repeat(F.lit(0.0), pad)).alias("scores"),
        F.concat(F.transform("items", lambda x: x["class_id"]), F.array_repeat(F.lit(0).cast("long"), pad)).alias("classes"),
        F.size("items").cast("int").alias("num_valid"),
    )


def align_ground_truth(predictions: DataFrame, truth: DataFrame, min_score: float = 0.2, k: int = 20) -> DataFrame:
    """Pair each image's top predictions (score above ``min_score``, at most ``k``) with all its true boxes.

    Predictions are ranked by score descending, then ``idx``.  One row per
    image present on either side; a missing side gives an empty list.
    """
    pred = predictions.filter(F.col("score") > F.lit(min_score))
    ranked = pred.withColumn(
        "__r", F.row_number().over(Window.partitionBy("image_id").orderBy(F.col("score").desc(), "idx"))
    ).filter(F.col("__r") <= k)
    p = ranked.groupBy("image_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("__r", "idx", *BOX_FIELDS, "score", "class_id"))),
            lambda x: x.dropFields("__r"),
        ).alias("predictions")
    )
    t = truth.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", *BOX_FIELDS, "class_id"))).alias("truth")
    )
    j = p.join(t, "image_id", "full_outer")
    return j.select(
        "image_id",
        F.coalesce("predictions", F.array().cast(p.schema["predictions"].dataType)).alias("predictions"),
        F.coalesce("truth", F.array().cast(t.schema["truth"].dataType)).alias("truth"),
    )
