"""Detections against true boxes: average precision and pairing, compared with plain Python."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from lakewright.operators.accuracy import average_precision
from lakewright.operators.detection import box_overlap
from lakewright.plans import detection

BOX = ["ymin", "xmin", "ymax", "xmax"]


def plain_average_precision(predictions, truth):
    """Walk every class's predictions in order, once per limit, and compare recalls as fractions."""
    boxes = defaultdict(list)
    for t in sorted(truth, key=lambda t: t.idx):
        boxes[t.class_id, t.image_id].append([t[c] for c in BOX])
    for kind in {t.class_id for t in truth}:
        total = sum(t.class_id == kind for t in truth)
        ordered = sorted((p for p in predictions if p.class_id == kind), key=lambda p: (-p.score, p.image_id, p.idx))
        for percent in range(50, 100, 5):
            taken, curve, found = set(), [], 0
            for seen, p in enumerate(ordered, 1):
                free = [(box_overlap([p[c] for c in BOX], b), i) for i, b in enumerate(boxes[kind, p.image_id]) if (p.image_id, i) not in taken]
                overlap, at = max(free, default=(0, 0))
                if overlap >= percent / 100:
                    taken.add((p.image_id, at))
                    found += 1
                curve.append((Fraction(found, total), found / seen))
            levels = [max((precision for recall, precision in curve if recall >= Fraction(i, 100)), default=0) for i in range(101)]
            yield kind, percent, total, len(ordered), pytest.approx(sum(levels) / 101, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_average_precision_equals_a_plain_walk(spark, request, folder):
    data = request.getfixturevalue(folder)
    tables = [spark.read.parquet(f"{data}/{t}.parquet").collect() for t in ("detection_candidates", "ground_truth")]
    found = sorted(map(tuple, detection.detection_average_precision(spark, data).collect()))
    assert found == sorted(plain_average_precision(*tables), key=lambda r: r[:2])


def test_average_precision_of_made_up_boxes(spark):
    """Ties in score and overlap, a class without predictions, one without true boxes, and an empty box."""
    truth = spark.createDataFrame(
        [(1, 0, 0.0, 0.0, 1.0, 1.0, 7), (1, 1, 0.0, 0.0, 1.0, 1.0, 7), (2, 0, 0.5, 0.5, 0.5, 0.9, 7), (2, 1, 0.0, 0.0, 1.0, 1.0, 8)],
        "image_id long, idx int, ymin double, xmin double, ymax double, xmax double, class_id long")
    predictions = spark.createDataFrame(
        [(1, i, 0.0, 0.0, 1.0, 1.0, 0.5, 7) for i in range(3)] + [(2, 3, 0.5, 0.5, 0.5, 0.9, 0.9, 7), (2, 4, 0.0, 0.0, 1.0, 1.0, 0.9, 9)],
        "image_id long, idx int, ymin double, xmin double, ymax double, xmax double, score double, class_id long")
    found = sorted(map(tuple, average_precision(predictions, truth).collect()))
    assert found == sorted(plain_average_precision(predictions.collect(), truth.collect()), key=lambda r: r[:2])
    assert {r[0] for r in found} == {7, 8}
    assert average_precision(predictions, truth.limit(0)).count() == 0


def test_predictions_stand_beside_all_true_boxes(spark, sf0001):
    boxes = [spark.read.parquet(f"{sf0001}/{t}.parquet").collect() for t in ("detection_candidates", "ground_truth")]
    found = {r.image_id: r for r in detection.align_ground_truth(spark, sf0001).collect()}
    for image in {b.image_id for side in boxes for b in side}:
        best = sorted((-b.score, b.idx) for b in boxes[0] if b.image_id == image and b.score > 0.2)[:20]
        true = sorted(b.idx for b in boxes[1] if b.image_id == image)
        if best or true:
            assert [(-p.score, p.idx) for p in found[image].predictions] == best
            assert [t.idx for t in found[image].truth] == true
