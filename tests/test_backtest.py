import numpy as np
from pyspark.sql import functions as F

from courtline.plans import backtest
from courtline.plans.modeling import TARGET, load_model_rows
from tests.conftest import data_dir


def test_each_month_is_predicted_from_earlier_rows_only(spark):
    rows = load_model_rows(spark, data_dir("sf0.01")).cache()
    got = {r.month: r for r in backtest.walk_forward_backtest(rows).collect()}
    pdf = rows.withColumn("month", F.trunc("game_date", "month")).select(
        "month", "season", "adjusted_close", TARGET, *backtest.BACKTEST_FEATURES).toPandas()
    assert set(got) == set(pdf[pdf.season > pdf.season.min()].month)
    for month in sorted(got)[::7]:
        old, new = pdf[pdf.month < month], pdf[pdf.month == month]
        x, y = old[backtest.BACKTEST_FEATURES].to_numpy(float), old[TARGET].to_numpy(float)
        beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
        pred = beta[0] + new[backtest.BACKTEST_FEATURES].to_numpy(float) @ beta[1:]
        r = got[month]
        assert (r.train_rows, r.rows) == (len(old), len(new))
        assert abs(r.model_mae - np.abs(pred - new[TARGET]).mean()) < 1e-6
        assert abs(r.line_mae - np.abs(new.adjusted_close - new[TARGET]).mean()) < 1e-9


def test_returns_of_bets(spark):
    """Invented predictions: a win on over, a loss, a push, a bet on under, and a prediction that equals the line."""
    rows = [(2021, 210.0, 207.0, 208.0), (2021, 215.0, 207.0, 206.0), (2021, 208.0, 207.0, 207.0),
            (2021, 195.0, 207.0, 200.0), (2021, 207.0, 207.0, 200.0), (2022, 207.0, 207.0, 200.0)]
    table = spark.createDataFrame(rows, f"season int, prediction double, adjusted_close double, {TARGET} double")
    got = {(r["season"], r["min_gap"]): tuple(r)[2:] for r in backtest.betting_returns(table).collect()}
    won = 100 / 110
    want = {0: (4, 2, 1, 2 * won - 1), 2: (3, 2, 0, 2 * won - 1), 5: (2, 1, 0, won - 1), 10: (1, 1, 0, won)}
    for gap, (bets, wins, pushes, profit) in want.items():
        r = got[2021, gap]
        assert r[:3] == (bets, wins, pushes) and abs(r[3] - profit) < 1e-9 and abs(r[4] - profit / bets) < 1e-9
        assert got[2022, gap] == (0, 0, 0, 0.0, None)
