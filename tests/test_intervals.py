import numpy as np
import pytest

from courtline.plans import intervals
from tests.conftest import data_dir


def test_intervals_equal_drawing_games_with_replacement(spark):
    """Invented errors of games with one or two rows that err alike."""
    rng, rows = np.random.default_rng(2), []
    for game in range(300):
        model, line = rng.exponential(9), rng.exponential(8)
        rows += [(f"g{game}", "test", model + rng.random(), line)] * (1 + game % 2)
    table = spark.createDataFrame(rows, "game_id string, split string, model_error double, line_error double").repartition(5)
    got = {r["measure"]: r for r in intervals.error_intervals(table).collect()}
    games = {}
    for game, _, model, line in rows:
        games.setdefault(game, []).append((1, model, line))
    sums = np.array([np.sum(g, axis=0) for g in games.values()])
    drawn = sums[rng.integers(0, 300, (8000, 300))].sum(axis=1)
    model, line = drawn[:, 1] / drawn[:, 0], drawn[:, 2] / drawn[:, 0]
    for measure, values in {"model_mae": model, "line_mae": line, "mae_difference": model - line}.items():
        lo, hi = np.quantile(values, [0.025, 0.975])
        r = got[measure]
        assert r["games"] == 300 and abs(r["lo"] - lo) < 0.1 * (hi - lo) and abs(r["hi"] - hi) < 0.1 * (hi - lo)
    assert got["model_mae"]["value"] == pytest.approx(np.mean([r[2] for r in rows]))


def test_a_rerun_gives_the_same_intervals(spark):
    one, two = (sorted(map(tuple, intervals.error_intervals_job(spark, data_dir("sf0.001")).collect())) for _ in range(2))
    assert len(one) == 6 and one == [pytest.approx(r) for r in two]
