import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck
from lakewright.plans import detection as D

CASES = [
    (D.suppress_overlaps, D.SUPPRESS_OVERLAPS_SQL),
    (D.boxes_to_pixels, D.BOXES_TO_PIXELS_SQL),
    (D.category_table, D.CATEGORY_TABLE_SQL),
    (D.validate_categories, D.VALIDATE_CATEGORIES_SQL),
    (D.label_lookup, D.LABEL_LOOKUP_SQL),
    (D.annotate_images, D.ANNOTATE_IMAGES_SQL),
    (D.box_centers, D.BOX_CENTERS_SQL),
    (D.score_histogram, D.SCORE_HISTOGRAM_SQL),
    (D.detections_by_class, D.DETECTIONS_BY_CLASS_SQL),
    (D.fixed_length_batches, D.FIXED_LENGTH_SQL),
    (D.merge_box_captions, D.MERGE_CAPTIONS_SQL),
    (D.keypoint_weights, D.KEYPOINT_WEIGHTS_SQL),
    (D.crop_keypoints, D.CROP_KEYPOINTS_SQL),
    (D.enclosing_boxes, D.ENCLOSING_BOXES_SQL),
    (D.augment_keypoints, D.AUGMENT_KEYPOINTS_SQL),
    (D.skeleton_edges, D.SKELETON_EDGES_SQL),
    (D.keypoints_to_pixels, D.KEYPOINTS_TO_PIXELS_SQL),
    (D.validate_annotations, D.VALIDATE_ANNOTATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _greedy(boxes, iou_limit=0.4, floor=0.6, k=100):
    """Plain-Python greedy suppression, the brute-force version the job is checked against."""
    def area(b):
        h, w = b[2] - b[0], b[3] - b[1]
        return h * w if h > 0 and w > 0 else 0.0

    def iou(a, b):
        ih = min(a[2], b[2]) - max(a[0], b[0])
        iw = min(a[3], b[3]) - max(a[1], b[1])
        inter = ih * iw if ih > 0 and iw > 0 else 0.0
        u = area(a) + area(b) - inter
        return inter / u if area(a) > 0 and area(b) > 0 and u > 0 else 0.0

    out = []
    for idx, box, score in sorted((c for c in boxes if c[2] > floor), key=lambda c: (-c[2], c[0])):
        if len(out) >= k:
            break
        if all(iou(box, b) <= iou_limit for _, b in out):
            out.append((idx, box))
    return [i for i, _ in out]


def test_suppression_matches_brute_force(spark, sf001):
    from lakewright.sources.tables import read_table

    cands = read_table(spark, sf001, "detection_candidates").collect()
    by_image = {}
    for r in cands:
        by_image.setdefault(r.image_id, []).append((r.idx, (r.ymin, r.xmin, r.ymax, r.xmax), r.score))
    got = {}
    for r in D.suppress_overlaps(spark, sf001).collect():
        got.setdefault(r.image_id, []).append((r.rank, r.idx))
    want = {img: _greedy(c) for img, c in by_image.items()}
    assert {img: [i for _, i in sorted(v)] for img, v in got.items()} == {i: v for i, v in want.items() if v}


def test_suppression_edge_cases(spark):
    from lakewright.operators.detection import suppress_overlaps

    rows = [
        # A > B > C; B overlaps both, A and C are apart: keeps A and C
        (1, 0, 0.0, 0.0, 1.0, 1.0, 0.9, 1),
        (1, 1, 0.0, 0.3, 1.0, 1.3, 0.8, 1),
        (1, 2, 0.0, 0.6, 1.0, 1.6, 0.7, 2),
        # the same box under two classes: only the higher score survives
        (2, 0, 0.1, 0.1, 0.5, 0.5, 0.7, 3),
        (2, 1, 0.1, 0.1, 0.5, 0.5, 0.8, 4),
        # empty boxes have IoU 0 with everything
        (3, 0, 0.2, 0.2, 0.2, 0.5, 0.9, 1),
        (3, 1, 0.2, 0.2, 0.2, 0.5, 0.8, 1),
        # a tie in score goes to the lower idx
        (4, 5, 0.0, 0.0, 0.5, 0.5, 0.75, 1),
        (4, 2, 0.0, 0.0, 0.5, 0.5, 0.75, 1),
    ]
    df = spark.createDataFrame(rows, "image_id long, idx int, ymin double, xmin double, ymax double, xmax double, score double, class_id long")
    want = [(1, 1, 0), (1, 2, 2), (2, 1, 1), (3, 1, 0), (3, 2, 1), (4, 1, 2)]
    got = sorted((r.image_id, r.rank, r.idx) for r in suppress_overlaps(df).collect())
    assert got == want


def test_pixel_box_example(spark):
    from lakewright.operators.detection import boxes_to_pixels

    boxes = spark.createDataFrame([(1, 0, 0.125, 0.25, 0.5, 0.75)], "image_id long, idx int, ymin double, xmin double, ymax double, xmax double")
    sizes = spark.createDataFrame([(1, 100, 200)], "image_id long, height int, width int")
    assert boxes_to_pixels(boxes, sizes).collect()[0].box == "50,12,150,50"


def test_histogram_edges(spark):
    from lakewright.operators.stats import histogram

    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,), (3.0,)], "v double")
    got = sorted((r.left_edge, r["count"]) for r in histogram(df, "v", [0.0, 1.0, 2.0]).collect())
    assert got == [(0.0, 1), (1.0, 2)]


def test_lorenz_example(spark):
    from lakewright.operators.stats import cumulative_share

    df = spark.createDataFrame([(1, 3.0), (2, 1.0)], "k long, v double")
    got = sorted(tuple(r) for r in cumulative_share(df, "v", ["k"]).collect())
    assert got == [(0.0, 0.25), (0.5, 1.0)]


def test_rotation_example_and_laws(spark):
    from lakewright.operators.keypoints import augment_keypoints

    pts = [(0.25, 0.125, 0.9)] + [(0.1 * i, 0.05 * i, 0.5) for i in range(1, 17)]
    df = spark.createDataFrame([(1, 0, pts)], "image_id long, idx int, keypoints array<struct<y:float,x:float,score:float>>")
    rows = {r.k: r for r in augment_keypoints(df).collect()}
    assert rows[0].rot_y == pytest.approx(0.875) and rows[0].rot_x == pytest.approx(0.25)
    # flipping twice returns the input
    flipped = [(rows[k].flip_y, rows[k].flip_x, 0.5) for k in range(17)]
    df2 = spark.createDataFrame([(1, 0, flipped)], df.schema)
    back = {r.k: r for r in augment_keypoints(df2).collect()}
    for k in range(17):
        assert back[k].flip_y == pytest.approx(pts[k][0], abs=1e-6)
        assert back[k].flip_x == pytest.approx(pts[k][1], abs=1e-6)


def test_decoder_agrees_with_spark_image_source(spark, sf001, tmp_path):
    import numpy as np

    decoded = {r.image_id: r for r in D.decode_images(spark, sf001).collect()}
    uploads = duck(sf001, "SELECT image_id, content FROM uploads")[1]
    for image_id, content in uploads:
        if decoded[image_id].ok:
            (tmp_path / f"{image_id}.png").write_bytes(content)
    ref = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    assert ref
    for r in ref:
        image_id = int(r.origin.rsplit("/", 1)[1].split(".")[0])
        mine = decoded[image_id]
        a = np.frombuffer(r.data, dtype=np.uint8).reshape(r.height, r.width, r.nChannels)
        rgb = a[:, :, [2, 1, 0]] if r.nChannels >= 3 else np.repeat(a, 3, axis=2)
        assert (mine.height, mine.width) == (r.height, r.width)
        assert np.frombuffer(mine.pixels, dtype=np.uint8).tobytes() == np.ascontiguousarray(rgb).tobytes()


def test_bad_images_fail_only_their_row(spark):
    from lakewright.operators.images import decode_images

    import zlib, struct

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    # made-up 2x2 image for the test, then cut-short, empty and junk versions of it
    raw = b"".join(b"\x00" + bytes([10, 20, 30, 40, 50, 60]) for _ in range(2))
    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 2, 2, 8, 2, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    df = spark.createDataFrame([(1, png), (2, png[:-12]), (3, b""), (4, b"junk")], "image_id long, content binary")
    got = {r.image_id: r for r in decode_images(df).collect()}
    assert got[1].ok and (got[1].height, got[1].width) == (2, 2) and got[1].pixels == bytes([10, 20, 30, 40, 50, 60]) * 2
    for i in (2, 3, 4):
        assert not got[i].ok and got[i].error and got[i].pixels is None


def test_crops_match_numpy_slices(spark, sf001):
    import numpy as np

    decoded = {r.image_id: r for r in D.decode_images(spark, sf001).collect()}
    boxes = {(r.image_id, r.idx): r for r in D.boxes_to_pixels(spark, sf001).collect()}
    crops = D.crop_detections(spark, sf001).collect()
    assert len(crops) == len(boxes)
    for c in crops:
        img = decoded[c.image_id]
        b = boxes[(c.image_id, c.idx)]
        a = np.frombuffer(img.pixels, dtype=np.uint8).reshape(img.height, img.width, 3)
        y0, y1 = sorted([min(max(b.px_ymin, 0), img.height), min(max(b.px_ymax, 0), img.height)])
        want = a[min(max(b.px_ymin, 0), img.height):min(max(b.px_ymax, 0), img.height),
                 min(max(b.px_xmin, 0), img.width):min(max(b.px_xmax, 0), img.width)]
        assert (c.crop_height, c.crop_width) == want.shape[:2]
        assert c.pixels == np.ascontiguousarray(want).tobytes()


def test_inference_gives_a_row_for_each_detection(spark, sf001):
    class Halves:  # made-up detector: the upper half of the image, then the lower, then one box too many
        def predict(self, image):
            boxes = [(0.0, 0.0, 0.5, 1.0), (0.5, 0.0, 1.0, 1.0), (0.0, 0.0, 0.0, 0.0)]
            return boxes, [1, image.shape[0], 3], [0.9, 0.8, 0.7], 2

    sizes = {r.image_id: r.height for r in D.image_sizes(spark, sf001).collect()}
    found = D.batch_inference(spark, sf001, Halves, "halves").select("image_id", "idx", "ymin", "score", "class_id").collect()
    expected = [(i, *rest) for i, height in sizes.items() for rest in ((0, 0.0, 0.9, 1), (1, 0.5, 0.8, height))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_resize_properties(spark):
    import numpy as np

    from lakewright.operators.images import nearest_indices, resize_images

    assert list(nearest_indices(5, 5)) == [0, 1, 2, 3, 4]
    assert list(nearest_indices(4, 7)) == [0, 1, 1, 2, 2, 3, 3]
    assert list(nearest_indices(3, 1)) == [0]
    img = np.arange(2 * 4 * 3, dtype=np.uint8).reshape(2, 4, 3)
    df = spark.createDataFrame([(1, True, 2, 4, img.tobytes())], "image_id long, ok boolean, height int, width int, pixels binary")
    r = resize_images(df, 8, 8, keep_aspect=True, pad=True).collect()[0]
    assert (r.height, r.width, r.true_height, r.true_width) == (8, 8, 4, 8)
    out = np.frombuffer(r.pixels, dtype=np.uint8).reshape(8, 8, 3)
    assert (out[4:] == 0).all()
    assert (out[0, 0] == img[0, 0]).all() and (out[3, 7] == img[1, 3]).all()
    s = resize_images(df, 3, 5).collect()[0]
    assert (s.height, s.width, s.true_height, s.true_width) == (3, 5, 3, 5)


def test_image_files_scan_and_decode(spark, sf001, tmp_path):
    from lakewright.operators.images import decode_images
    from lakewright.sources.blobs import image_file_scan

    uploads = duck(sf001, "SELECT image_id, content FROM uploads")[1]
    for image_id, content in uploads[:5]:
        (tmp_path / f"{image_id}.png").write_bytes(content)
    files = image_file_scan(spark, str(tmp_path), "*.png")
    named = files.select(F.regexp_extract("path", r"(\d+)\.png$", 1).cast("long").alias("image_id"), "content")
    got = {r.image_id: r.ok for r in decode_images(named).collect()}
    want = {r.image_id: r.ok for r in D.decode_images(spark, sf001).collect()}
    assert got == {i: want[i] for i, _ in uploads[:5]}


def test_category_defaults_only_for_an_empty_label_map(spark):
    from lakewright.operators.detection import category_table

    schema = "position int, id int, name string, display_name string, keypoints array<struct<id:int,label:string>>"
    empty = category_table(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 90 and {r.name for r in empty if r.id == 7} == {"category_7"}
    one = category_table(spark.createDataFrame([(0, 3, "/m/x", None, None), (1, 3, "/m/y", "Y", None), (2, 95, "z", None, None)], schema))
    assert [tuple(r) for r in one.collect()] == [(3, "/m/x")]


def _encode_png(img, color, ftype):
    """Minimal PNG encoder for the test: one filter type on every row, 8-bit samples."""
    import struct
    import zlib

    import numpy as np

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    h, w, c = img.shape
    rows, prior = [], np.zeros(w * c, dtype=np.int64)
    for y in range(h):
        cur = img[y].reshape(-1).astype(np.int64)
        out = []
        for i in range(len(cur)):
            a = int(cur[i - c]) if i >= c else 0
            b = int(prior[i])
            d = int(prior[i - c]) if i >= c else 0
            pred = {0: 0, 1: a, 2: b, 3: (a + b) >> 1}.get(ftype)
            if ftype == 4:
                p = a + b - d
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - d)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else d)
            out.append((int(cur[i]) - pred) & 0xFF)
        rows.append(bytes([ftype] + out))
        prior = cur
    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"".join(rows))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("ftype", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("color,channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_filters_and_colour_types(ftype, color, channels):
    import numpy as np

    from lakewright.functions.png import decode_png

    rng = np.random.default_rng(ftype * 10 + color)
    img = rng.integers(0, 256, (7, 9, channels)).astype(np.uint8)
    h, w, rgb = decode_png(_encode_png(img, color, ftype))
    want = np.repeat(img[:, :, :1], 3, axis=2) if channels <= 2 else img[:, :, :3]
    assert (h, w) == (7, 9)
    assert rgb == np.ascontiguousarray(want).tobytes()
