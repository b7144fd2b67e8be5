import random

from courtline.plans import matchups
from tests.compare import counted


def test_finds_effects_of_pairs_that_single_teams_do_not_have(spark):
    """Invented totals: pairs of like teams score 20 more, others 20 less; a new team appears in the last season."""
    chosen, rows, teams = random.Random(1), [], [f"T{i}" for i in range(12)]
    for season in range(2019, 2024):
        for _ in range(400):
            a, b = chosen.sample(range(12), 2)
            total = 200 + 2 * a - b + (20 if a % 2 == b % 2 else -20) + chosen.gauss(0, 8)
            rows.append((teams[a], teams[b], chosen.choice("HV"), season, total))
    rows.append(("NEW", "T1", "H", 2023, 200.0))
    table = spark.createDataFrame(rows, "team string, opponent string, location string, season int, total double")
    table, read = counted(table)
    predicted, report = matchups.matchup_effects_model(table, "total")
    assert read.value == len(rows)
    errors = {r["prediction"]: r["mse"] for r in report.collect()}
    assert errors["main_total"] > 350 and errors["predicted_total"] < 100
    assert predicted.count() == 401 and predicted.where("predicted_total is null or isnan(predicted_total)").count() == 0
