"""Keypoint preparation over candidate rows.

A candidate's ``keypoints`` list holds ``(y, x, score)`` points, position
``k`` being the keypoint number; NaN marks a missing coordinate and is read as
NULL here, because Spark orders NaN above every number.  Everything works on
each row's own list with array functions, so none of these jobs shuffles,
except where a per-image check is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keypoint k of a left-right flip takes input keypoint FLIP_PERMUTATION[k]
# (17-point human pose: nose, then left/right pairs).
FLIP_PERMUTATION = [0, 2, 1, 4, 3, 6, 5, 8, 7, 10, 9, 12, 11, 14, 13, 16, 15]
# Skeleton segments of the 17-point pose, as (start keypoint, end keypoint).
SKELETON_EDGES = [
    (0, 1), (0, 2), (1, 3), (2, 4), (5, 6), (5, 7), (7, 9), (6, 8),
    (8, 10), (5, 11), (6, 12), (11, 12), (11, 13), (13, 15), (12, 14), (14, 16),
]
POSE_POINTS = 17


def _num(c: Column) -> Column:
    """A float coordinate as double, NaN read as NULL."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("double")


def _clean_point(p: Column) -> Column:
    """A point with NaN read as NULL; a point that lacks one coordinate has neither."""
    whole = _num(p["y"]).isNotNull() & _num(p["x"]).isNotNull()
    y, x = (F.when(whole, _num(p[c])) for c in ("y", "x"))
    return F.named_struct(F.lit("y"), y, F.lit("x"), x, F.lit("score"), _num(p["score"]))


def clean_points(df: DataFrame) -> Column:
    """The keypoints list with NaN coordinates and scores as NULL."""
    return F.transform(F.col("keypoints"), _clean_point)


def explode_keypoints(df: DataFrame) -> DataFrame:
    """One row per keypoint: ``image_id, idx, k, y, x, score``; NULL lists give none."""
    return df.select("image_id", "idx", F.posexplode(clean_points(df)).alias("k", "p")).select(
        "image_id", "idx", F.col("k").cast("int").alias("k"), "p.y", "p.x", "p.score"
    )


def normalised_check(points: DataFrame, limit: float = 1.01) -> DataFrame:
    """Per image: whether its largest non-missing coordinate is at most ``limit``.

    Images whose keypoints are all missing, or that have none, pass.
    """
    return points.groupBy("image_id").agg(
        F.max(F.greatest("y", "x")).alias("largest")
    ).select("image_id", "largest", F.coalesce(F.col("largest") <= F.lit(limit), F.lit(True)).alias("normalised"))


def keypoints_to_pixels(points: DataFrame, sizes: DataFrame, limit: float = 1.01) -> tuple[DataFrame, DataFrame]:
    """Scale normalised keypoints to pixels; returns ``(pixel rows, failing images)``.

    Only images present in ``sizes`` are considered.  An image passes when its
    keypoints look normalised (largest coordinate at most ``limit``).
    """
    sized = points.join(sizes.select("image_id", "height", "width"), "image_id")
    check = normalised_check(sized, limit)
    j = sized.join(check, "image_id")
    ok = j.filter("normalised").select(
        "image_id", "idx", "k",
        (F.col("y") * F.col("height")).alias("y_px"),
        (F.col("x") * F.col("width")).alias("x_px"),
    )
    failing = check.filter(~F.col("normalised")).select("image_id", "largest")
    return ok, failing


def keypoints_to_normalised(points: DataFrame, sizes: DataFrame, limit: float = 1.01) -> tuple[DataFrame, DataFrame]:
    """Scale pixel keypoints to ``[0, 1]``; images whose coordinates look normalised already fail."""
    sized = points.join(sizes.select("image_id", "height", "width"), "image_id")
    check = sized.groupBy("image_id").agg(F.max(F.greatest("y", "x")).alias("largest")).select(
        "image_id", "largest", F.coalesce(F.col("largest") > F.lit(limit), F.lit(False)).alias("in_pixels")
    )
    j = sized.join(check, "image_id")
    ok = j.filter("in_pixels").select(
        "image_id", "idx", "k", (F.col("y") / F.col("height")).alias("y"), (F.col("x") / F.col("width")).alias("x")
    )
    return ok, check.filter(~F.col("in_pixels")).select("image_id", "largest")


def crop_to_window(points: DataFrame, ymin: float, xmin: float, ymax: float, xmax: float) -> DataFrame:
    """Clamp, blank or re-express keypoints relative to a window; missing points stay NULL."""
    y, x = F.col("y"), F.col("x")
    missing = y.isNull() | x.isNull()
    inside = (y >= ymin) & (y <= ymax) & (x >= xmin) & (x <= xmax)

    def unless_missing(c: Column) -> Column:
        return F.when(~missing, c)

    return points.select(
        "image_id", "idx", "k",
        unless_missing(F.least(F.greatest(y, F.lit(ymin)), F.lit(ymax))).alias("clamp_y"),
        unless_missing(F.least(F.greatest(x, F.lit(xmin)), F.lit(xmax))).alias("clamp_x"),
        unless_missing(inside).alias("inside"),
        unless_missing(F.when(inside, y)).alias("kept_y"),
        unless_missing(F.when(inside, x)).alias("kept_x"),
        unless_missing((y - F.lit(ymin)) / F.lit(ymax - ymin)).alias("rel_y"),
        unless_missing((x - F.lit(xmin)) / F.lit(xmax - xmin)).alias("rel_x"),
    )


def enclosing_boxes(candidates: DataFrame) -> DataFrame:
    """Tightest box around each candidate's non-missing keypoints; all NULL when none exist."""
    pts = clean_points(candidates)
    present = F.filter(pts, lambda p: p["y"].isNotNull() & p["x"].isNotNull())
    ys = F.transform(present, lambda p: p["y"])
    xs = F.transform(present, lambda p: p["x"])
    return candidates.filter(F.col("keypoints").isNotNull()).select(
        "image_id", "idx",
        F.array_min(ys).alias("ymin"), F.array_min(xs).alias("xmin"),
        F.array_max(ys).alias("ymax"), F.array_max(xs).alias("xmax"),
    )


def augment_keypoints(candidates: DataFrame, permutation: Sequence[int] = FLIP_PERMUTATION) -> DataFrame:
    """Left-right flip with a keypoint permutation, and a quarter-turn rotation.

    Flip: output ``k`` takes input ``permutation[k]`` as ``(y, 1 - x)``.
    Rotate: point ``k`` becomes ``(1 - x, y)``.  Lists of other lengths than
    the permutation are skipped; missing stays missing.
    """
    n = len(permutation)
    pts = clean_points(candidates)
    perm = F.array(*[F.lit(p) for p in permutation])
    flipped = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.element_at(pts, F.element_at(perm, k + 1) + 1))
    rows = candidates.filter(F.size("keypoints") == n).select(
        "image_id", "idx", F.posexplode(F.arrays_zip(flipped.alias("f"), pts.alias("p"))).alias("k", "z")
    )
    f, p = F.col("z.f"), F.col("z.p")
    return rows.select(
        "image_id", "idx", F.col("k").cast("int").alias("k"),
        f["y"].alias("flip_y"), (F.lit(1.0) - f["x"]).alias("flip_x"),
        (F.lit(1.0) - p["x"]).alias("rot_y"), p["y"].alias("rot_x"),
    )


def keypoint_weights(points: DataFrame, visible_flag: Column | None = None, weight: Column | None = None) -> DataFrame:
    """Visibility and training weight per keypoint.

    Visible means flagged (default true) and no missing coordinate; the weight
    is the keypoint's weight (default 1) when visible, else 0.
    """
    flag = F.coalesce(visible_flag, F.lit(True)) if visible_flag is not None else F.lit(True)
    w = F.coalesce(weight, F.lit(1.0)) if weight is not None else F.lit(1.0)
    visible = flag & F.col("y").isNotNull() & F.col("x").isNotNull()
    return points.select(
        "image_id", "idx", "k", visible.alias("visible"),
        F.when(visible, w).otherwise(F.lit(0.0)).cast("double").alias("weight"),
    )


def skeleton_edges(candidates: DataFrame, edges: Sequence[tuple[int, int]] = SKELETON_EDGES,
                   min_score: float = 0.5) -> DataFrame:
    """Segments whose two keypoints exist, are not missing and score above ``min_score``."""
    pts = clean_points(candidates)
    edge_list = F.array(*[F.named_struct(F.lit("s"), F.lit(s), F.lit("e"), F.lit(e)) for s, e in edges])
    rows = candidates.filter(F.col("keypoints").isNotNull()).select(
        "image_id", "idx", pts.alias("pts"), F.explode(edge_list).alias("edge")
    )
    n = F.size("pts")
    a = F.when(F.col("edge.s") < n, F.element_at("pts", F.col("edge.s") + 1))
    b = F.when(F.col("edge.e") < n, F.element_at("pts", F.col("edge.e") + 1))

    def good(p: Column) -> Column:
        return p.isNotNull() & p["y"].isNotNull() & p["x"].isNotNull() & F.coalesce(p["score"] > F.lit(min_score), F.lit(False))

    return rows.select("image_id", "idx", F.col("edge.s").alias("start_k"), F.col("edge.e").alias("end_k"),
                       a.alias("a"), b.alias("b")).filter(good(F.col("a")) & good(F.col("b"))).select(
        "image_id", "idx", "start_k", "end_k",
        F.col("a.y").alias("y1"), F.col("a.x").alias("x1"), F.col("b.y").alias("y2"), F.col("b.x").alias("x2"),
    )


def validate_annotations(candidates: DataFrame, sizes: DataFrame, min_side: int = 32,
                         points: int = POSE_POINTS, low: float = 0.0, high: float = 1.1) -> DataFrame:
    """Violations: undersized images, keypoint lists of the wrong length, box coordinates out of range."""
    undersized = sizes.filter((F.col("height") < min_side) | (F.col("width") < min_side)).select(
        "image_id", F.lit(None).cast("int").alias("idx"), F.lit("undersized").alias("violation")
    )
    coords = [F.col(c) for c in ("ymin", "xmin", "ymax", "xmax")]
    out_of_range = F.lit(False)
    for c in coords:
        out_of_range = out_of_range | (c < F.lit(low)) | (c > F.lit(high))
    boxes = candidates.filter(out_of_range).select("image_id", "idx", F.lit("box_out_of_range").alias("violation"))
    counts = candidates.filter(F.col("keypoints").isNotNull() & (F.size("keypoints") != points)).select(
        "image_id", "idx", F.lit("keypoint_count").alias("violation")
    )
    return undersized.unionByName(boxes).unionByName(counts)


def regroup_annotations(candidates: DataFrame, points: int = POSE_POINTS) -> DataFrame:
    """Flatten each image's ``[instance][keypoint]`` points into one list, and split it back.

    The flat list concatenates the instances' lists in ``idx`` order; the
    split regroups it into lists of ``points`` when the flat length is a
    multiple of ``points`` (``splits`` true), else it is NULL.
    """
    per_image = candidates.filter(F.col("keypoints").isNotNull()).groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", clean_points(candidates).alias("pts")))).alias("inst")
    )
    flat = F.flatten(F.transform("inst", lambda i: i["pts"]))
    out = per_image.select("image_id", F.size("inst").alias("instances"), flat.alias("flat"))
    n = F.size("flat")
    splits = (n % F.lit(points)) == 0
    regrouped = F.transform(
        F.sequence(F.lit(0), F.greatest(n / F.lit(points) - 1, F.lit(0)).cast("int")),
        lambda i: F.slice("flat", i * F.lit(points) + 1, F.lit(points)),
    )
    return out.select(
        "image_id", "instances", F.size("flat").alias("points"), "flat",
        splits.alias("splits"), F.when(splits & (n > 0), regrouped).alias("regrouped"),
    )
