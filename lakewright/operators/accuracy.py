"""How well detections agree with true boxes: matching per image, then precision over recall per class.

Matching looks at one image and class at a time, whose boxes are few, and streams through them in sorted order.
Precision needs each class's predictions in one order across all images.  That order is cut into ranges, and what
lies before a range is added from one small row per range and class, so a class may hold any share of all predictions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.operators.detection import BOX_FIELDS, box_overlap
from lakewright.workspace import shared_root

IOU_PERCENTS = range(50, 100, 5)
RECALL_STEPS = 100


def match_predictions(predictions: DataFrame, truth: DataFrame, iou_percents: Sequence[int] = IOU_PERCENTS) -> DataFrame:
    """Whether each prediction finds a true box, for every overlap limit: ``class_id, score, image_id, idx, hits``.

    Predictions choose by score, then ``idx``: each takes the free true box of its image and class with the greatest
    overlap, the greater ``idx`` on ties, if that reaches the limit.  ``hits`` has 1 or 0 for each limit.
    """
    columns = ["image_id", "class_id", "idx", *BOX_FIELDS]
    rows = truth.select(*columns, F.lit(None).cast("double").alias("score")).union(predictions.select(*columns, "score"))
    ordered = rows.repartition("image_id", "class_id").sortWithinPartitions(
        "image_id", "class_id", F.col("score").desc_nulls_first(), "idx"
    )
    limits = [percent / 100 for percent in iou_percents]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, boxes, taken = None, [], []
        for batch in batches:
            hits, predicted = [], []
            for i, (image, kind, _, *box, score) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                if (image, kind) != group:
                    group, boxes, taken = (image, kind), [], [set() for _ in limits]
                if score is None:
                    boxes.append(box)
                    continue
                # Best first; true boxes come by rising idx, so the later one goes first on ties.
                best = sorted(((box_overlap(box, true), at) for at, true in enumerate(boxes)), reverse=True)
                found = []
                for limit, gone in zip(limits, taken):
                    overlap, at = next((b for b in best if b[1] not in gone), (0.0, None))
                    found.append(int(overlap >= limit))
                    if found[-1]:
                        gone.add(at)
                predicted.append(i)
                hits.append(found)
            kept = batch.select(["class_id", "score", "image_id", "idx"]).take(pa.array(predicted, pa.int32()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(hits, pa.list_(pa.int32()))], [*kept.schema.names, "hits"])

    return ordered.mapInArrow(run, "class_id long, score double, image_id long, idx int, hits array<int>")


def average_precision(predictions: DataFrame, truth: DataFrame, iou_percents: Sequence[int] = IOU_PERCENTS) -> DataFrame:
    """Average precision per class and overlap limit: ``class_id, iou_percent, true_boxes, predictions, average_precision``.

    The mean, over recalls of 0, 0.01 and so on to 1, of the best precision at that recall or a higher one.  Only
    classes with true boxes have rows; without predictions their value is 0.
    """
    shared_root(predictions.sparkSession)
    order = [F.col("class_id"), F.col("score").desc(), F.col("image_id"), F.col("idx")]
    # The checkpoint keeps every branch on the same ranges, also after a lost executor.
    ranged = match_predictions(predictions, truth, iou_percents).repartitionByRange(*order)
    placed = ranged.select("*", F.spark_partition_id().alias("part")).checkpoint()
    limits = [(i, f"hits{percent}") for i, percent in enumerate(iou_percents)]
    rows = placed.select("*", *(F.col("hits")[i].cast("long").alias(name) for i, name in limits))
    names = [name for _, name in limits]

    earlier = Window.partitionBy("class_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("class_id", "part").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in names))
    before = parts.select("class_id", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", *names)))
    so_far = Window.partitionBy("class_id", "part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(
        "class_id", "part", *names, F.count("*").over(so_far).alias("n"), *(F.sum(c).over(so_far).alias(f"{c}_found") for c in names)
    ).join(before, ["class_id", "part"])

    # The best precision is always reached right at a match.
    points = F.array(*(
        F.struct(F.lit(percent).alias("iou_percent"), F.col(c).alias("hit"), (F.col(f"{c}_found") + F.col(f"{c}_before")).alias("found"))
        for percent, c in zip(iou_percents, names)
    ))
    matches = running.select("class_id", (F.col("n") + F.col("n_before")).alias("seen"), F.inline(points)).where("hit = 1")
    real = truth.groupBy("class_id").agg(F.count("*").alias("true_boxes"))
    step = F.floor(RECALL_STEPS * F.col("found") / F.col("true_boxes")).cast("int")
    exact = F.when((step + 1) * F.col("true_boxes") <= RECALL_STEPS * F.col("found"), step + 1).when(
        step * F.col("true_boxes") > RECALL_STEPS * F.col("found"), step - 1).otherwise(step)
    best = matches.join(real, "class_id").groupBy("class_id", "iou_percent", exact.alias("step")).agg(
        F.max(F.col("found") / F.col("seen")).alias("precision")
    )
    # Up to 101 rows per class and limit: the best precision from each recall step up, held down to the next lower step.
    from_here = Window.partitionBy("class_id", "iou_percent").orderBy(F.desc("step"))
    reached = best.select(
        "class_id", "iou_percent",
        (F.max("precision").over(from_here) * (F.col("step") - F.coalesce(F.lead("step").over(from_here), F.lit(-1)))).alias("area"),
    ).groupBy("class_id", "iou_percent").agg((F.sum("area") / (RECALL_STEPS + 1)).alias("average_precision"))
    made = predictions.groupBy("class_id").agg(F.count("*").alias("predictions"))
    return (
        real.join(made, "class_id", "left")
        .select("*", F.explode(F.array(*map(F.lit, iou_percents))).alias("iou_percent"))
        .join(reached, ["class_id", "iou_percent"], "left")
        .select(
            "class_id", "iou_percent", "true_boxes", F.coalesce("predictions", F.lit(0)).alias("predictions"),
            F.coalesce("average_precision", F.lit(0.0)).alias("average_precision"),
        )
    )


def _overlap(a: Column, b: Column) -> Column:
    """``box_overlap`` of two structs with the box fields."""
    sides = [(F.least(a[high], b[high]) - F.greatest(a[low], b[low])) for low, high in (("ymin", "ymax"), ("xmin", "xmax"))]
    inter = F.when((sides[0] > 0) & (sides[1] > 0), sides[0] * sides[1]).otherwise(0.0)
    areas = [F.when((x["ymax"] > x["ymin"]) & (x["xmax"] > x["xmin"]), (x["ymax"] - x["ymin"]) * (x["xmax"] - x["xmin"])).otherwise(0.0)
             for x in (a, b)]
    union = areas[0] + areas[1] - inter
    return F.when((areas[0] > 0) & (areas[1] > 0) & (union > 0), inter / union).otherwise(0.0)


def class_confusion(predictions: DataFrame, truth: DataFrame, iou: float = 0.5) -> DataFrame:
    """How often each true class was detected as each class: ``true_class, predicted_class, boxes``.

    In every image the pair with the greatest overlap matches first, whatever its classes, then the next whose boxes are
    both free, down to ``iou``.  Missed boxes have no predicted class, invented ones no true class.
    """

    def per_image(boxes: DataFrame, name: str) -> DataFrame:
        held = F.struct("idx", "class_id", *(F.col(c).cast("double").alias(c) for c in BOX_FIELDS))
        return boxes.groupBy("image_id").agg(F.array_sort(F.collect_list(held)).alias(name))

    # An image has few boxes, so both lists and their pairs stay small.
    images = per_image(truth, "true").join(per_image(predictions, "found"), "image_id", "full")
    images = images.select(*(F.coalesce(c, F.array().cast(images.schema[c].dataType)).alias(c) for c in ("true", "found")))
    pairs = F.flatten(F.transform("true", lambda t, i: F.transform("found", lambda f, j: F.struct(
        (-_overlap(t, f)).alias("order"), j.alias("found"), i.alias("true")))))
    best_first = F.array_sort(F.filter(pairs, lambda p: p["order"] <= -iou))
    nothing = F.array().cast("array<struct<order:double,found:int,true:int>>")

    def match(taken: Column, pair: Column) -> Column:
        used = F.exists(taken, lambda t: (t["found"] == pair["found"]) | (t["true"] == pair["true"]))
        return F.when(used, taken).otherwise(F.concat(taken, F.array(pair)))

    matched = images.withColumn("taken", F.aggregate(best_first, nothing, match))

    def free(side: str) -> Column:
        return F.filter(side, lambda _, i: ~F.exists("taken", lambda t: t[side] == i))

    def outcome(true: Column | None, found: Column | None) -> Column:
        none = F.lit(None).cast("long")
        return F.struct((none if true is None else true).alias("true_class"), (none if found is None else found).alias("predicted_class"))

    outcomes = F.concat(
        F.transform("taken", lambda t: outcome(F.col("true")[t["true"]]["class_id"], F.col("found")[t["found"]]["class_id"])),
        F.transform(free("true"), lambda t: outcome(t["class_id"], None)),
        F.transform(free("found"), lambda f: outcome(None, f["class_id"])),
    )
    return matched.select(F.inline(outcomes)).groupBy("true_class", "predicted_class").agg(F.count("*").alias("boxes"))
