import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.plans import sparse
from courtline.plans.modeling import TARGET


def _rows(spark, tail=0.0):
    """Invented seasons whose total follows the line and one feature; another feature is constant, one a near copy."""
    rng, rows = np.random.default_rng(8), []
    names = sparse.SPARSE_FEATURES
    for season in range(2019, 2024):
        x = rng.normal(100, 5, (200, len(names)))
        x[:, 3], x[:, 5] = 7.0, x[:, 4] + rng.normal(0, 0.1, 200)
        y = x[:, -1] + 2 * x[:, 0] + rng.normal(0, 8, 200) + (tail if season == 2023 else 0) * x[:, 1]
        rows += [(season, int(t > v[-1]), *map(float, v), float(t)) for v, t in zip(x, y, strict=True)]
    return spark.createDataFrame(rows, ["season", "actual_over_under", *names, TARGET]).withColumn("season", F.col("season").cast("int"))


def _proximal_fit(x, y, penalty):
    """The same problem solved on the rows themselves, by another method."""
    keep = x.std(axis=0) > 0
    z, b = (x[:, keep] - x[:, keep].mean(axis=0)) / x[:, keep].std(axis=0), np.zeros(keep.sum())
    step = 1 / np.linalg.eigvalsh(z.T @ z / len(z)).max()
    for _ in range(60_000):
        b = b - step * (z.T @ (z @ b - (y - y.mean())) / len(z))
        b = np.sign(b) * np.maximum(0, np.abs(b) - step * penalty)
    out = np.zeros(x.shape[1])
    out[keep] = b
    return out


def test_fits_and_errors_equal_those_of_the_rows(spark):
    rows = _rows(spark).cache()
    graded, report = sparse.sparse_regression_path(rows)
    got, data = {r["season"]: r for r in graded.collect()}, rows.toPandas()
    products, centre = sparse.season_products(rows, [*sparse.SPARSE_FEATURES, TARGET])
    x, y, season = data[sparse.SPARSE_FEATURES].to_numpy(), data[TARGET].to_numpy(), data.season.to_numpy()
    for penalty in (0.1, 3.0):
        train = season != 2021
        want = _proximal_fit(x[train], y[train], penalty)
        error, scaled = sparse.sparse_fits(sum(p for s, p in products.items() if s != 2021), [penalty])[penalty]
        assert scaled == pytest.approx(want, abs=1e-6)
        left = np.column_stack([np.ones(200), np.column_stack([x, y])[~train] - centre]) @ error
        assert left @ left == pytest.approx(error @ products[2021] @ error)
    assert set(got) == set(range(2019, 2024)) and all({"adjusted_close", sparse.SPARSE_FEATURES[0]} <= set(r["features"]) for r in got.values())
    assert all(r["rows"] == 200 and 50 < r["mse"] < 90 for r in got.values())
    assert report.count() == 5 * len(sparse.PENALTIES) and report.where("chosen").count() == 5


def test_a_held_out_season_never_changes_its_own_fit(spark):
    one, two = ({r["season"]: r for r in sparse.sparse_regression_path(_rows(spark, tail).cache())[0].collect()} for tail in (0.0, 3.0))
    assert (one[2023]["penalty"], one[2023]["features"]) == (two[2023]["penalty"], two[2023]["features"])
    assert one[2023]["mse"] != two[2023]["mse"] and one[2020]["features"] != two[2020]["features"]
