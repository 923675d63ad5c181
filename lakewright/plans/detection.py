"""Object-detection jobs over uploads, raw detector candidates and the label map."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators import accuracy, detection, images, keypoints, stats
from lakewright.sources.tables import read_table
from lakewright.workspace import run_folder

# Suppression settings of the detection service.
IOU_LIMIT = 0.4
SCORE_FLOOR = 0.6
MAX_BOXES = 100
NUM_CLASSES = 90
# Fixed crop window of the keypoint crop job.
KEYPOINT_WINDOW = (0.1, 0.1, 0.9, 0.9)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detection_candidates")


def _boxes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(spark, data_dir).select(*detection.CANDIDATE_COLUMNS)


def accepted_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.suppress_overlaps(_boxes_only(spark, data_dir), IOU_LIMIT, SCORE_FLOOR, MAX_BOXES)


def decoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.decode_images(read_table(spark, data_dir, "uploads"))


def image_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_images(spark, data_dir).filter(F.col("ok")).select("image_id", "height", "width")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.category_table(read_table(spark, data_dir, "label_items"), NUM_CLASSES)


def suppress_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy non-maximum suppression of each image's candidates across classes."""
    return accepted_boxes(spark, data_dir)


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded image bytes decoded to RGB pixels; bad images fail only their row."""
    return decoded_images(spark, data_dir)


def pixel_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.boxes_to_pixels(accepted_boxes(spark, data_dir), image_sizes(spark, data_dir))


def boxes_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted boxes in pixel coordinates of decoded images, printed x first."""
    return pixel_boxes(spark, data_dir).select("image_id", "idx", "px_xmin", "px_ymin", "px_xmax", "px_ymax", "box")


def category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id to name for ids 1 to 90."""
    return categories(spark, data_dir)


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label items that break the label-map rules."""
    return detection.validate_categories(read_table(spark, data_dir, "label_items"))


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class names of accepted boxes; unknown ids are marked."""
    named = detection.label_lookup(accepted_boxes(spark, data_dir), categories(spark, data_dir))
    return named.select("image_id", "idx", "class_id", "class_name", "known")


def detections_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's boxes and scores for every class 1 to 90, empty classes included."""
    return detection.detections_by_class(_boxes_only(spark, data_dir), NUM_CLASSES)


def merge_box_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captions of identical boxes merged per image, up to 20 distinct boxes."""
    return detection.merge_box_captions(_boxes_only(spark, data_dir), categories(spark, data_dir))


def box_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoint of every candidate box."""
    return detection.box_centers(_boxes_only(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate scores over ten equal bins from 0 to 1."""
    return stats.histogram(_boxes_only(spark, data_dir), "score", [i / 10 for i in range(11)])


def fixed_length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's candidate arrays truncated or zero-padded to 50 entries."""
    return detection.fixed_length_batches(_boxes_only(spark, data_dir), 50)


def align_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's predictions scoring above 0.2, at most 20, beside its true boxes."""
    return detection.align_ground_truth(_boxes_only(spark, data_dir), read_table(spark, data_dir, "ground_truth"), 0.2, 20)


def detection_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the detector per class and overlap limit, against the annotators' boxes."""
    return accuracy.average_precision(_boxes_only(spark, data_dir), read_table(spark, data_dir, "ground_truth"))


def detection_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes the service's published boxes mix up, miss or invent."""
    return accuracy.class_confusion(accepted_boxes(spark, data_dir), read_table(spark, data_dir, "ground_truth"))


def crop_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pixel crop per accepted box of every decoded image."""
    boxes = detection.boxes_to_pixels(accepted_boxes(spark, data_dir), image_sizes(spark, data_dir))
    return images.crop_detections(read_table(spark, data_dir, "uploads"), boxes)


def annotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline rectangles (1 px, green) and caption anchors to draw per accepted box."""
    named = detection.label_lookup(pixel_boxes(spark, data_dir), categories(spark, data_dir))
    return named.select(
        "image_id", "idx",
        F.col("px_xmin").alias("x1"), F.col("px_ymin").alias("y1"),
        F.col("px_xmax").alias("x2"), F.col("px_ymax").alias("y2"),
        F.col("class_name").alias("caption"),
        (F.col("px_xmin") + 5).alias("anchor_x"), (F.col("px_ymin") + 20).alias("anchor_y"),
    )


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded images resized to 64 x 64 keeping aspect ratio and padding, with their true shape."""
    return images.resize_images(decoded_images(spark, data_dir), 64, 64, keep_aspect=True, pad=True)


def batch_inference(spark: SparkSession, data_dir: str, load_model: Callable[[], object], model_key: str) -> DataFrame:
    """Run a detector over every decoded upload, one model load per worker."""
    return images.batch_inference(decoded_images(spark, data_dir), load_model, model_key)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return keypoints.explode_keypoints(_candidates(spark, data_dir))


def keypoints_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keypoints of images whose points are normalised, scaled to pixels; failing images are reported."""
    ok, failing = keypoints.keypoints_to_pixels(_points(spark, data_dir), image_sizes(spark, data_dir))
    failing.write.mode("append").parquet(run_folder(spark, "reports/keypoints_not_normalised"))
    return ok


def crop_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keypoints clamped to, kept inside, or re-expressed in the 0.1 to 0.9 window."""
    return keypoints.crop_to_window(_points(spark, data_dir), *KEYPOINT_WINDOW)


def enclosing_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tightest box around each candidate's keypoints."""
    return keypoints.enclosing_boxes(_candidates(spark, data_dir))


def augment_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-right flip and quarter-turn rotation of 17-point keypoint lists."""
    return keypoints.augment_keypoints(_candidates(spark, data_dir))


def keypoint_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visibility and training weight of every keypoint."""
    return keypoints.keypoint_weights(_points(spark, data_dir))


def skeleton_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pose skeleton segments whose two ends exist and score above 0.5."""
    return keypoints.skeleton_edges(_candidates(spark, data_dir))


def regroup_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's keypoints flattened over instances and split back into 17-point lists."""
    return keypoints.regroup_annotations(_candidates(spark, data_dir))


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersized images, wrong-length keypoint lists and out-of-range box coordinates."""
    return keypoints.validate_annotations(_candidates(spark, data_dir), image_sizes(spark, data_dir))


# DuckDB statements stating what the jobs return, used to test them.

SUPPRESS_OVERLAPS_SQL = """
WITH RECURSIVE c AS (
  SELECT image_id, idx, ymin, xmin, ymax, xmax, score, class_id,
         row_number() OVER (PARTITION BY image_id ORDER BY score DESC, idx) AS pos
  FROM detection_candidates WHERE score > 0.6),
walk AS (
  SELECT image_id, CAST(0 AS BIGINT) AS pos,
         CAST([] AS STRUCT(idx INTEGER, ymin DOUBLE, xmin DOUBLE, ymax DOUBLE, xmax DOUBLE, score DOUBLE, class_id BIGINT)[]) AS acc
  FROM (SELECT DISTINCT image_id FROM c)
  UNION ALL
  SELECT w.image_id, w.pos + 1,
         CASE WHEN len(w.acc) < 100 AND NOT coalesce(list_bool_or(list_transform(w.acc, lambda a:
              CASE WHEN (a.ymax - a.ymin) > 0 AND (a.xmax - a.xmin) > 0 AND (c.ymax - c.ymin) > 0 AND (c.xmax - c.xmin) > 0
                        AND least(a.ymax, c.ymax) - greatest(a.ymin, c.ymin) > 0 AND least(a.xmax, c.xmax) - greatest(a.xmin, c.xmin) > 0
                   THEN (least(a.ymax, c.ymax) - greatest(a.ymin, c.ymin)) * (least(a.xmax, c.xmax) - greatest(a.xmin, c.xmin))
                        / ((a.ymax - a.ymin) * (a.xmax - a.xmin) + (c.ymax - c.ymin) * (c.xmax - c.xmin)
                           - (least(a.ymax, c.ymax) - greatest(a.ymin, c.ymin)) * (least(a.xmax, c.xmax) - greatest(a.xmin, c.xmin)))
                   ELSE 0.0 END > 0.4)), false)
              THEN list_append(w.acc, {'idx': c.idx, 'ymin': c.ymin, 'xmin': c.xmin, 'ymax': c.ymax, 'xmax': c.xmax, 'score': c.score, 'class_id': c.class_id})
              ELSE w.acc END
  FROM walk w JOIN c ON c.image_id = w.image_id AND c.pos = w.pos + 1),
final AS (SELECT image_id, acc FROM walk QUALIFY pos = max(pos) OVER (PARTITION BY image_id))
SELECT image_id, b.idx AS idx, b.ymin AS ymin, b.xmin AS xmin, b.ymax AS ymax, b.xmax AS xmax, b.score AS score,
       b.class_id AS class_id, CAST(rank AS INTEGER) AS rank
FROM (SELECT image_id, unnest(acc) AS b, generate_subscripts(acc, 1) AS rank FROM final)
"""

# Images whose bytes form a whole PNG (signature first, IEND chunk last) and their IHDR size.
DECODABLE_SIZES_SQL = """
SELECT image_id,
       CAST(('0x' || substr(hex(content), 41, 8)) AS BIGINT) AS height,
       CAST(('0x' || substr(hex(content), 33, 8)) AS BIGINT) AS width
FROM uploads
WHERE octet_length(content) >= 57
  AND substr(hex(content), 1, 16) = '89504E470D0A1A0A'
  AND right(hex(content), 24) = '0000000049454E44AE426082'
"""

BOXES_TO_PIXELS_SQL = f"""
WITH b AS ({SUPPRESS_OVERLAPS_SQL}), s AS ({DECODABLE_SIZES_SQL}),
p AS (
  SELECT b.image_id, b.idx,
         CAST(trunc(b.xmin * s.width) AS INTEGER) AS px_xmin, CAST(trunc(b.ymin * s.height) AS INTEGER) AS px_ymin,
         CAST(trunc(b.xmax * s.width) AS INTEGER) AS px_xmax, CAST(trunc(b.ymax * s.height) AS INTEGER) AS px_ymax
  FROM b JOIN s USING (image_id))
SELECT image_id, idx, px_xmin, px_ymin, px_xmax, px_ymax,
       px_xmin || ',' || px_ymin || ',' || px_xmax || ',' || px_ymax AS box
FROM p
"""

CATEGORY_TABLE_SQL = """
WITH named AS (
  SELECT id, arg_min(coalesce(display_name, name), position) AS name
  FROM label_items WHERE id BETWEEN 1 AND 90 GROUP BY id)
SELECT id, name FROM named
UNION ALL
SELECT CAST(i AS INTEGER) AS id, 'category_' || i AS name FROM range(1, 91) t(i)
WHERE NOT EXISTS (SELECT 1 FROM label_items)
"""

VALIDATE_CATEGORIES_SQL = """
SELECT position, id, 'negative_id' AS violation FROM label_items WHERE id < 0
UNION ALL
SELECT position, id, 'id_zero_not_background' FROM label_items WHERE id = 0 AND name IS DISTINCT FROM 'background'
UNION ALL
SELECT position, id, 'repeated_keypoint_id' FROM label_items
WHERE keypoints IS NOT NULL
  AND len(list_distinct(list_transform(keypoints, lambda k: k.id))) < len(list_transform(keypoints, lambda k: k.id))
"""

LABEL_LOOKUP_SQL = f"""
WITH b AS ({SUPPRESS_OVERLAPS_SQL}), cat AS ({CATEGORY_TABLE_SQL})
SELECT b.image_id, b.idx, b.class_id, coalesce(cat.name, 'N/A') AS class_name, cat.id IS NOT NULL AS known
FROM b LEFT JOIN cat ON b.class_id = cat.id
"""

ANNOTATE_IMAGES_SQL = f"""
WITH p AS ({BOXES_TO_PIXELS_SQL}), l AS ({LABEL_LOOKUP_SQL})
SELECT p.image_id, p.idx, p.px_xmin AS x1, p.px_ymin AS y1, p.px_xmax AS x2, p.px_ymax AS y2,
       l.class_name AS caption, p.px_xmin + 5 AS anchor_x, p.px_ymin + 20 AS anchor_y
FROM p JOIN l USING (image_id, idx)
"""

BOX_CENTERS_SQL = """
SELECT image_id, idx, (ymin + ymax) / 2 AS center_y, (xmin + xmax) / 2 AS center_x FROM detection_candidates
"""

SCORE_HISTOGRAM_SQL = """
WITH bins AS (SELECT i, i / 10 AS left_edge, (i + 1) / 10 AS right_edge FROM range(0, 10) t(i))
SELECT b.left_edge, count(c.score) AS count
FROM bins b LEFT JOIN detection_candidates c
  ON c.score >= b.left_edge AND (c.score < b.right_edge OR (b.i = 9 AND c.score <= b.right_edge))
GROUP BY b.left_edge
"""

DETECTIONS_BY_CLASS_SQL = """
WITH grid AS (SELECT image_id, CAST(k AS BIGINT) AS class_id
              FROM (SELECT DISTINCT image_id FROM detection_candidates), range(1, 91) t(k)),
g AS (
  SELECT image_id, class_id,
         list({'ymin': ymin, 'xmin': xmin, 'ymax': ymax, 'xmax': xmax} ORDER BY idx) AS boxes,
         list(score ORDER BY idx) AS scores
  FROM detection_candidates WHERE class_id BETWEEN 1 AND 90 GROUP BY ALL)
SELECT grid.image_id, grid.class_id,
       coalesce(g.boxes, CAST([] AS STRUCT(ymin DOUBLE, xmin DOUBLE, ymax DOUBLE, xmax DOUBLE)[])) AS boxes,
       coalesce(g.scores, CAST([] AS DOUBLE[])) AS scores
FROM grid LEFT JOIN g USING (image_id, class_id)
"""

FIXED_LENGTH_SQL = """
WITH g AS (
  SELECT image_id,
         list({'ymin': ymin, 'xmin': xmin, 'ymax': ymax, 'xmax': xmax} ORDER BY idx)[1:50] AS boxes,
         list(score ORDER BY idx)[1:50] AS scores, list(class_id ORDER BY idx)[1:50] AS classes
  FROM detection_candidates GROUP BY image_id)
SELECT image_id,
       list_concat(boxes, list_transform(range(50 - len(boxes)),
                   lambda i: {'ymin': 0.0, 'xmin': 0.0, 'ymax': 0.0, 'xmax': 0.0})) AS boxes,
       list_concat(scores, list_transform(range(50 - len(scores)), lambda i: 0.0)) AS scores,
       list_concat(classes, list_transform(range(50 - len(classes)), lambda i: CAST(0 AS BIGINT))) AS classes,
       CAST(len(scores) AS INTEGER) AS num_valid
FROM g
"""

MERGE_CAPTIONS_SQL = f"""
WITH cat AS ({CATEGORY_TABLE_SQL}),
c AS (
  SELECT d.image_id, d.idx, d.ymin, d.xmin, d.ymax, d.xmax,
         coalesce(cat.name, 'N/A') || ': ' || CAST(round_even(100 * d.score, 0) AS BIGINT) || '%' AS caption
  FROM detection_candidates d LEFT JOIN cat ON d.class_id = cat.id WHERE d.score > 0.5),
f AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY image_id, ymin, xmin, ymax, xmax ORDER BY idx) = 1
                 THEN 1 ELSE 0 END AS first FROM c),
w AS (
  SELECT *, sum(first) OVER (PARTITION BY image_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            - first AS seen_before FROM f)
SELECT image_id, min(idx) AS first_idx, ymin, xmin, ymax, xmax, list(caption ORDER BY idx) AS captions
FROM w WHERE seen_before < 20 GROUP BY image_id, ymin, xmin, ymax, xmax
"""

_POINTS_SQL = """
SELECT image_id, idx, CAST(k - 1 AS INTEGER) AS k,
       CASE WHEN isnan(p.y) THEN NULL ELSE CAST(p.y AS DOUBLE) END AS y,
       CASE WHEN isnan(p.x) THEN NULL ELSE CAST(p.x AS DOUBLE) END AS x,
       CASE WHEN isnan(p.score) THEN NULL ELSE CAST(p.score AS DOUBLE) END AS score
FROM (SELECT image_id, idx, unnest(keypoints) AS p, generate_subscripts(keypoints, 1) AS k
      FROM detection_candidates WHERE keypoints IS NOT NULL)
"""

KEYPOINT_WEIGHTS_SQL = f"""
SELECT image_id, idx, k, (y IS NOT NULL AND x IS NOT NULL) AS visible,
       CASE WHEN y IS NOT NULL AND x IS NOT NULL THEN 1.0 ELSE 0.0 END AS weight
FROM ({_POINTS_SQL})
"""

CROP_KEYPOINTS_SQL = f"""
SELECT image_id, idx, k,
       CASE WHEN y IS NULL OR x IS NULL THEN NULL ELSE least(greatest(y, 0.1), 0.9) END AS clamp_y,
       CASE WHEN y IS NULL OR x IS NULL THEN NULL ELSE least(greatest(x, 0.1), 0.9) END AS clamp_x,
       CASE WHEN y IS NULL OR x IS NULL THEN NULL ELSE (y BETWEEN 0.1 AND 0.9 AND x BETWEEN 0.1 AND 0.9) END AS inside,
       CASE WHEN y BETWEEN 0.1 AND 0.9 AND x BETWEEN 0.1 AND 0.9 THEN y END AS kept_y,
       CASE WHEN y BETWEEN 0.1 AND 0.9 AND x BETWEEN 0.1 AND 0.9 THEN x END AS kept_x,
       CASE WHEN y IS NULL OR x IS NULL THEN NULL ELSE (y - 0.1) / 0.8 END AS rel_y,
       CASE WHEN y IS NULL OR x IS NULL THEN NULL ELSE (x - 0.1) / 0.8 END AS rel_x
FROM ({_POINTS_SQL})
"""

ENCLOSING_BOXES_SQL = f"""
SELECT d.image_id, d.idx, min(p.y) AS ymin, min(p.x) AS xmin, max(p.y) AS ymax, max(p.x) AS xmax
FROM detection_candidates d
LEFT JOIN ({_POINTS_SQL}) p ON p.image_id = d.image_id AND p.idx = d.idx AND p.y IS NOT NULL AND p.x IS NOT NULL
WHERE d.keypoints IS NOT NULL GROUP BY d.image_id, d.idx
"""

AUGMENT_KEYPOINTS_SQL = f"""
WITH perm AS (SELECT unnest([0, 2, 1, 4, 3, 6, 5, 8, 7, 10, 9, 12, 11, 14, 13, 16, 15]) AS src,
                     generate_subscripts([0, 2, 1, 4, 3, 6, 5, 8, 7, 10, 9, 12, 11, 14, 13, 16, 15], 1) - 1 AS k),
p AS ({_POINTS_SQL}),
full17 AS (SELECT image_id, idx FROM detection_candidates WHERE len(keypoints) = 17)
SELECT p.image_id, p.idx, p.k, s.y AS flip_y, 1.0 - s.x AS flip_x, 1.0 - p.x AS rot_y, p.y AS rot_x
FROM p JOIN full17 USING (image_id, idx) JOIN perm ON perm.k = p.k
JOIN p s ON s.image_id = p.image_id AND s.idx = p.idx AND s.k = perm.src
"""

SKELETON_EDGES_SQL = f"""
WITH e AS (SELECT unnest([0, 0, 1, 2, 5, 5, 7, 6, 8, 5, 6, 11, 11, 13, 12, 14]) AS s,
                  unnest([1, 2, 3, 4, 6, 7, 9, 8, 10, 11, 12, 12, 13, 15, 14, 16]) AS e),
p AS (SELECT * FROM ({_POINTS_SQL}) WHERE y IS NOT NULL AND x IS NOT NULL AND score > 0.5)
SELECT a.image_id, a.idx, e.s AS start_k, e.e AS end_k, a.y AS y1, a.x AS x1, b.y AS y2, b.x AS x2
FROM e JOIN p a ON a.k = e.s JOIN p b ON b.image_id = a.image_id AND b.idx = a.idx AND b.k = e.e
"""

KEYPOINTS_TO_PIXELS_SQL = f"""
WITH s AS ({DECODABLE_SIZES_SQL}), p AS ({_POINTS_SQL}),
chk AS (SELECT image_id, coalesce(max(greatest(y, x)) <= 1.01, true) AS ok FROM p JOIN s USING (image_id) GROUP BY 1)
SELECT p.image_id, p.idx, p.k, p.y * s.height AS y_px, p.x * s.width AS x_px
FROM p JOIN s USING (image_id) JOIN chk USING (image_id) WHERE chk.ok
"""

VALIDATE_ANNOTATIONS_SQL = f"""
SELECT image_id, CAST(NULL AS INTEGER) AS idx, 'undersized' AS violation FROM ({DECODABLE_SIZES_SQL})
WHERE height < 32 OR width < 32
UNION ALL
SELECT image_id, idx, 'box_out_of_range' FROM detection_candidates
WHERE least(ymin, xmin, ymax, xmax) < 0 OR greatest(ymin, xmin, ymax, xmax) > 1.1
UNION ALL
SELECT image_id, idx, 'keypoint_count' FROM detection_candidates WHERE keypoints IS NOT NULL AND len(keypoints) <> 17
"""
