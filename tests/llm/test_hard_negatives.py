import math

import numpy as np
import pytest

from courtline.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, part int, place int, size int"


def all_scores(rows, is_anchor):
    """Hard negatives by comparing every anchor with every row."""
    usable = []
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, label, [math.floor(x * 256) for x in vector]))
    found = []
    for anchor, label, vector in usable:
        if is_anchor(anchor):
            scores = [(-sum(map(int.__mul__, vector, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(vector)]
            scores.sort()
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                near = [(n, i) for n, i, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p]
                found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1, 3e5])
def test_equals_all_scores(spark, monkeypatch, scale):
    """Over several blocks of rows and anchors, with ties, odd rows and numbers that need wider fields."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 8))
    vectors = [(centres[i % 4] * 0.7 + rng.standard_normal(8) * 0.5) * scale for i in range(300)]
    vectors[120:140] = [vectors[100]] * 20
    odd = [None, [], [math.nan] * 8, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [0.0] * 8, [1.0] * 5, [2.0] * 5]
    rows = [(i, int(rng.integers(3)), v.tolist(), 1, 2, 3) for i, v in enumerate(vectors)]
    rows += [(300 + i, 1, v, 1, 2, 3) for i, v in enumerate(odd)] + [(310, None, [1.0] * 8, 1, 2, 3), (None, 1, [1.0] * 8, 1, 2, 3)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, table["id"] % 10 == 0).collect()))
    want = all_scores(rows, lambda i: i % 10 == 0)
    assert len(want) > 100 and got == want
    assert hard_negatives.hard_negatives(table.limit(0), table["id"] % 10 == 0).count() == 0


def test_packed_scores_in_fields_of_every_width():
    rng = np.random.default_rng(5)
    for size, width in ((100, 4), (1 << 20, 8), (1 << 30, 16)):
        rows, anchor = rng.integers(-size, size, (50, 6)), rng.integers(-size, size, 6)
        block = hard_negatives.PackedBlock(rows, int(np.abs(anchor).max()))
        assert block.width == width and (block.scores(anchor.tolist()) == rows @ anchor).all()
