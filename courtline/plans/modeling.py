"""Model inputs and exact statistics: folds, correlations, scaling, PCA, least squares.

Rows are graded team-games with twenty pre-game features: the means of
the team's three previous games of the season (pts, fgp, three_pp, ftp,
reb, ast, tov, ortg, drtg, netrtg) and the same for its opponent. The
target is the game's total score; the game's closing total is the line.

Every fit is a handful of aggregates computed in one pass over the rows
(moments, co-moments, counts); only those statistics -- sized by the
number of features, never by the rows -- reach the driver, where the small
linear algebra (a 20 x 20 eigen- or least-squares problem) is solved with
NumPy. Fitted models are applied back as column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from courtline.functions.formulas import huber
from courtline.plans import sqltext as q
from courtline.plans.form import FORM_CTE_TAIL, FORM_STATS, pregame_form
from courtline.plans.games import GRADED_CTE, load_graded
from courtline.plans.reports import TRAIN_LAST_SEASON, split_of
from courtline.sources.sinks import stored

# The twenty pre-game features, team then opponent, in stat order.
TEAM_FEATURES = [f"{s}_pregame_avg" for s in FORM_STATS]
FEATURES = TEAM_FEATURES + [f"{c}_opponent" for c in TEAM_FEATURES]
TARGET = "total_score"
# Cross-validation folds and the seed that fixes them.
FOLDS = 5
SEED = 42
# Features whose absolute correlation with the target exceeds this are selected.
SELECTION_THRESHOLD = 0.2
# Share of variance the kept principal components must exceed.
PCA_VARIANCE = 0.95


def featured_rows(graded: DataFrame, games: DataFrame) -> DataFrame:
    """Every graded team-game with its twenty pre-game features, null where unknown."""
    p = pregame_form(games).select("team", "game_date", *TEAM_FEATURES)
    o = p.select(F.col("team").alias("opponent"), "game_date", *[F.col(c).alias(f"{c}_opponent") for c in TEAM_FEATURES])
    return (graded.join(p, ["team", "game_date"], "left").join(o, ["opponent", "game_date"], "left")
            .withColumn(TARGET, F.col(TARGET).cast("double")))


def load_known_rows(spark: SparkSession, root: str) -> DataFrame:
    """Graded team-games with all twenty features known; the total score may be missing."""
    graded, games = load_graded(spark, root)
    return featured_rows(graded, games).na.drop(how="any", subset=FEATURES)


def with_target(rows: DataFrame) -> DataFrame:
    """The rows a model can be fitted or graded on: those whose total score is known."""
    return rows.where(F.col(TARGET).isNotNull())


def load_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_target(load_known_rows(spark, root))


def fold_of(key, folds: int = FOLDS, seed: int = SEED) -> Column:
    """Fold 0..folds-1 from the first 32 bits of md5(seed ':' key); stable across runs."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("bigint")
    return (h % folds).cast("int")


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold``: both rows of a game share it, since it hashes the game id."""
    return rows.withColumn("fold", fold_of("game_id", folds, seed))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are known; null when either side is constant.

    Spark computes an aggregate named several times once, so many features share ``y``'s variance.
    """
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def target_correlation(rows: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """feature, r and rank (by |r| descending, nulls last, ties by name), in one aggregate."""
    one = rows.agg(*[pearson(f, target).alias(f) for f in features])
    entries = F.array(*[F.struct(F.col(f).isNull().alias("missing"), (-F.abs(F.col(f))).alias("key"),
                                 F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features])
    return (one.select(F.posexplode(F.sort_array(entries)).alias("pos", "e"))
            .select("e.feature", "e.r", (F.col("pos") + 1).cast("int").alias("rank")))


def correlation_matrix(rows: DataFrame, names: list[str]) -> DataFrame:
    """r for every ordered pair of ``names`` (a name with itself included), from one aggregate.

    ``rows`` must be complete (no nulls in ``names``): each pair's r is then
    its population covariance over the square root of the two variances, so
    one covariance per unordered pair (the diagonal gives the variances) is
    all the aggregate computes. Null when either column is constant.
    """
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    one = rows.agg(*[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs])

    def r(i, j):
        return F.try_divide(F.col(f"c{i}_{j}"), F.sqrt(F.col(f"c{i}_{i}") * F.col(f"c{j}_{j}")))

    cells = []
    for i, j in pairs:
        cells.append(F.struct(F.lit(names[i]).alias("feature_a"), F.lit(names[j]).alias("feature_b"),
                              r(i, j).alias("r")))
        if i != j:
            cells.append(F.struct(F.lit(names[j]).alias("feature_a"), F.lit(names[i]).alias("feature_b"),
                                  r(i, j).alias("r")))
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("season") <= TRAIN_LAST_SEASON)


def select_features(rows: DataFrame, threshold: float = SELECTION_THRESHOLD) -> DataFrame:
    """Correlations over training seasons only, and whether |r| exceeds ``threshold``."""
    r = target_correlation(train_rows(rows))
    r = r.withColumn("r", F.when(~F.isnan("r"), F.col("r")))
    return r.select("feature", "r", F.coalesce(F.abs("r") > threshold, F.lit(False)).alias("selected"))


# ---------------------------------------------------------------------------
# Scaling and principal components


def fit_standardizer(rows: DataFrame, features=FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Means and population deviations (zero replaced by one), from one aggregate."""
    stats = rows.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    mean = np.array([stats[f"m{i}"] for i in range(len(features))], dtype=float)
    sd = np.array([stats[f"s{i}"] for i in range(len(features))], dtype=float)
    sd = np.where((sd == 0) | np.isnan(sd), 1.0, sd)
    return mean, sd


def standardized(features, mean, sd) -> list[Column]:
    return [(F.col(f) - float(m)) / float(s) for f, m, s in zip(features, mean, sd)]


def standardize_features(rows: DataFrame) -> DataFrame:
    """z vectors of every split's rows, scaled with training-season statistics."""
    mean, sd = fit_standardizer(train_rows(rows))
    return (rows.withColumn("split", split_of("season")).where(F.col("split").isNotNull())
            .select("game_id", "team", "split", F.array(*standardized(FEATURES, mean, sd)).alias("z")))


def covariance_matrix(rows: DataFrame, exprs: list[Column]) -> np.ndarray:
    """Population covariance of the given expressions, from one aggregate."""
    n = len(exprs)
    named = rows.select(*[e.alias(f"v{i}") for i, e in enumerate(exprs)])
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    one = named.agg(*[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((n, n))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = one[f"c{i}_{j}"] or 0.0
    return cov


def principal_components(cov: np.ndarray, share: float = PCA_VARIANCE):
    """Eigenvalues (descending, clipped at zero), eigenvectors, shares and the kept count."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = np.clip(values[order], 0.0, None), vectors[:, order]
    total = values.sum()
    explained = values / total if total > 0 else np.zeros_like(values)
    cumulative = np.cumsum(explained)
    k = int(np.argmax(cumulative > share)) + 1 if (cumulative > share).any() else len(values)
    return values, vectors, explained, cumulative, k


def pca_variance(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Variance explained by each principal component of the standardized training rows."""
    tr = train_rows(rows)
    mean, sd = fit_standardizer(tr)
    _, _, explained, cumulative, k = principal_components(covariance_matrix(tr, standardized(FEATURES, mean, sd)))
    schema = StructType([StructField("component", IntegerType()), StructField("explained", DoubleType()),
                         StructField("cumulative", DoubleType()), StructField("kept", BooleanType())])
    data = [(i + 1, float(e), float(c), i < k) for i, (e, c) in enumerate(zip(explained, cumulative))]
    return spark.createDataFrame(data, schema)


# ---------------------------------------------------------------------------
# Least squares


def solve_least_squares(cov: np.ndarray, mean: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from the covariance of [features..., target] and means.

    The minimum-norm solution (pseudo-inverse) when features are collinear.
    """
    sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
    beta = np.linalg.pinv(sxx, rcond=1e-10, hermitian=True) @ sxy
    return float(mean[-1] - beta @ mean[:-1]), beta


def fit_least_squares(rows: DataFrame, features=FEATURES, target: str = TARGET) -> tuple[float, np.ndarray]:
    """Ordinary least squares with intercept, no penalty, in one pass over ``rows``."""
    cols = list(features) + [target]
    mean_row = rows.agg(*[F.avg(c).alias(c) for c in cols]).first()
    mean = np.array([mean_row[c] for c in cols], dtype=float)
    cov = covariance_matrix(rows, [F.col(c) for c in cols])
    return solve_least_squares(cov, mean)


def linear_prediction(intercept: float, beta: np.ndarray, features=FEATURES) -> Column:
    out = F.lit(float(intercept))
    for f, b in zip(features, beta):
        out = out + F.col(f) * float(b)
    return out


def over_under(pred, line) -> Column:
    pred = F.col(pred) if isinstance(pred, str) else pred
    line = F.col(line) if isinstance(line, str) else line
    return F.when(pred > line, 1).otherwise(0)


def linear_holdout(rows: DataFrame) -> DataFrame:
    """Fit on training seasons; predict every validation and test row, its own total known or not."""
    intercept, beta = fit_least_squares(with_target(train_rows(rows)))
    pred = linear_prediction(intercept, beta)
    return (rows.withColumn("split", split_of("season")).where(F.col("split").isin("validation", "test"))
            .withColumn("predicted_total_score", pred)
            .select("game_id", "team", "split", "predicted_total_score",
                    over_under("predicted_total_score", "adjusted_close").alias("predicted_over_under"),
                    "actual_over_under"))


def holdout_metrics(rows: DataFrame) -> DataFrame:
    """Per held-out split: how the least-squares fit and the closing line predict the total score.

    The fit uses the training seasons, as in :func:`linear_holdout`. Per
    split (validation, test): rows, the fit's MSE, MAE, Huber loss (delta
    1) and over/under accuracy against the line, and the MSE and MAE of the
    line itself taken as the prediction -- the bar a model has to clear.
    One grouped aggregate over the held-out rows.
    """
    intercept, beta = fit_least_squares(train_rows(rows))
    pred = linear_prediction(intercept, beta)
    e = F.col("predicted_total_score") - F.col(TARGET)
    line_e = F.col("adjusted_close") - F.col(TARGET)
    agree = (over_under("predicted_total_score", "adjusted_close") == F.col("actual_over_under")).cast("double")
    held = (rows.withColumn("split", split_of("season")).where(F.col("split").isin("validation", "test"))
            .withColumn("predicted_total_score", pred))
    return held.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(huber(e)).alias("huber"), F.avg(agree).alias("accuracy"),
        F.avg(line_e * line_e).alias("line_mse"), F.avg(F.abs(line_e)).alias("line_mae"))


def fold_moments(rows: DataFrame, cols: list[str]) -> tuple[dict, np.ndarray]:
    """Per-fold count, sums and cross-product sums of the columns, centred on the global means.

    One grouped aggregate gives every fold's moments; a fold's training
    statistics are the totals minus its own.
    """
    mean_row = rows.agg(*[F.avg(c).alias(c) for c in cols]).first()
    center = np.array([mean_row[c] for c in cols], dtype=float)
    n = len(cols)
    c = [F.col(x) - float(m) for x, m in zip(cols, center)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    agg = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"),
                                   *[F.sum(c[i]).alias(f"s{i}") for i in range(n)],
                                   *[F.sum(c[i] * c[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    moments = {}
    for r in agg:
        s = np.array([r[f"s{i}"] for i in range(n)], dtype=float)
        p = np.zeros((n, n))
        for i, j in pairs:
            p[i, j] = p[j, i] = r[f"p{i}_{j}"]
        moments[r["fold"]] = (r["n"], s, p)
    return moments, center


def cross_validated_predictions(rows: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """Out-of-fold least-squares predictions: each fold scored by a fit on the other folds."""
    cols = list(features) + [target]
    moments, center = fold_moments(rows, cols)
    total_n = sum(m[0] for m in moments.values())
    total_s = sum(m[1] for m in moments.values())
    total_p = sum(m[2] for m in moments.values())
    pred = None
    for k, (n_k, s_k, p_k) in moments.items():
        n, s, p = total_n - n_k, total_s - s_k, total_p - p_k
        if n <= 0:
            continue
        mu = s / n
        cov = p / n - np.outer(mu, mu)
        intercept, beta = solve_least_squares(cov, center + mu)
        expr = linear_prediction(intercept, beta, features)
        pred = F.when(F.col("fold") == k, expr) if pred is None else pred.when(F.col("fold") == k, expr)
    return rows.withColumn("predicted_total_score", pred)


def fold_metrics(pred: DataFrame) -> DataFrame:
    """Per-fold rows, MSE, MAE and over/under accuracy, plus fold -1 with their unweighted means."""
    e = F.col("predicted_total_score") - F.col(TARGET)
    agree = (over_under("predicted_total_score", "adjusted_close") == F.col("actual_over_under")).cast("double")
    per_fold = (pred.groupBy("fold")
                .agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                     F.avg(agree).alias("accuracy")))
    mean = per_fold.agg(F.lit(-1).alias("fold"), F.sum("rows").alias("rows"), F.avg("mse").alias("mse"),
                        F.avg("mae").alias("mae"), F.avg("accuracy").alias("accuracy"))
    return per_fold.unionByName(mean)


# ---------------------------------------------------------------------------
# Form-based grading and game sequences


def over_under_accuracy(rows_with_form: DataFrame) -> DataFrame:
    """Per season: rows and the share whose form-based label matches the actual one."""
    pred = F.col("pts_pregame_avg") + F.col("pts_pregame_avg_opponent")
    agree = (over_under(pred, "adjusted_close") == F.col("actual_over_under")).cast("double")
    return rows_with_form.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), F.avg(agree).alias("accuracy"))


def graded_with_pts_form(graded: DataFrame, games: DataFrame) -> DataFrame:
    p = pregame_form(games, ["pts"]).select("team", "game_date", "pts_pregame_avg")
    o = p.select(F.col("team").alias("opponent"), "game_date", F.col("pts_pregame_avg").alias("pts_pregame_avg_opponent"))
    return (graded.join(p, ["team", "game_date"]).join(o, ["opponent", "game_date"])
            .where(F.col("pts_pregame_avg").isNotNull() & F.col("pts_pregame_avg_opponent").isNotNull()))


def game_sequences(graded: DataFrame, games: DataFrame, steps: int = 3) -> DataFrame:
    """Each graded team-game with its team's ``steps`` previous graded games of the season.

    history holds [pts, opponent pts, total_score, adjusted_close] of each
    earlier game, oldest first; label is this game's total score.
    """
    g = graded.join(games.select("team", "game_date", "pts"), ["team", "game_date"], "inner")
    step = F.array(*[F.col(c).cast("double") for c in ["pts", "opponent_pts", "total_score", "adjusted_close"]])
    w = Window.partitionBy("team", "season").orderBy("game_date").rowsBetween(-steps, -1)
    return (g.withColumn("history", F.collect_list(step).over(w)).where(F.size("history") == steps)
            .select("game_id", "team", "history", F.col("total_score").cast("double").alias("label"),
                    "season", "game_date", "adjusted_close", "actual_over_under"))


# ---------------------------------------------------------------------------
# Jobs


def assign_folds_job(spark: SparkSession, root: str) -> DataFrame:
    graded, _ = load_graded(spark, root)
    return graded.select("game_id", "team", fold_of("game_id").alias("fold"))


def target_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return target_correlation(load_model_rows(spark, root))


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(load_model_rows(spark, root), FEATURES + [TARGET])


def select_features_job(spark: SparkSession, root: str) -> DataFrame:
    return select_features(load_model_rows(spark, root))


def standardize_features_job(spark: SparkSession, root: str) -> DataFrame:
    return standardize_features(load_known_rows(spark, root))


def pca_variance_job(spark: SparkSession, root: str) -> DataFrame:
    return pca_variance(spark, load_known_rows(spark, root))


def linear_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    return linear_holdout(stored(load_known_rows(spark, root), "linear_holdout"))


def holdout_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_metrics(stored(load_model_rows(spark, root), "holdout_metrics"))


def cross_validate_linear_job(spark: SparkSession, root: str) -> DataFrame:
    rows = stored(with_folds(load_model_rows(spark, root)), "cross_validate_linear")
    return fold_metrics(cross_validated_predictions(rows))


def over_under_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    graded, games = load_graded(spark, root)
    return over_under_accuracy(graded_with_pts_form(graded, games))


def game_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    graded, games = load_graded(spark, root)
    return game_sequences(graded, games).select("game_id", "team", "history", "label")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PREGAME = ", ".join(
    f"avg({s}) OVER w3 AS {s}_pregame_avg" for s in FORM_STATS)
MODEL_ROWS_CTE = GRADED_CTE + FORM_CTE_TAIL + f""",
pregame AS (SELECT team, game_date, {_PREGAME} FROM form
            WINDOW w3 AS (PARTITION BY team, season ORDER BY game_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
known_rows AS (
  SELECT g.*, {', '.join(f'p.{c}' for c in TEAM_FEATURES)}, {', '.join(f'o.{c} AS {c}_opponent' for c in TEAM_FEATURES)}
  FROM graded g JOIN pregame p ON p.team = g.team AND p.game_date = g.game_date
  JOIN pregame o ON o.team = g.opponent AND o.game_date = g.game_date
  WHERE {' AND '.join(f'p.{c} IS NOT NULL AND o.{c} IS NOT NULL' for c in TEAM_FEATURES)}),
model_rows AS (SELECT * FROM known_rows WHERE total_score IS NOT NULL)"""

FOLD_SQL = "CAST(CAST(('0x' || substr(md5('42:' || game_id), 1, 8)) AS BIGINT) % 5 AS INTEGER)"

ASSIGN_FOLDS_SQL = "WITH " + GRADED_CTE + f"\nSELECT game_id, team, {FOLD_SQL} AS fold FROM graded"


def _pearson_sql(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


def _correlation_sql(where: str = "TRUE") -> str:
    return "WITH " + MODEL_ROWS_CTE + ",\ncorr AS (" + "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, {_pearson_sql(f, 'CAST(total_score AS DOUBLE)')} AS r FROM model_rows WHERE {where}"
        for f in FEATURES) + ")"


TARGET_CORRELATION_SQL = _correlation_sql() + """
SELECT feature, r, CAST(row_number() OVER (ORDER BY r IS NULL, abs(r) DESC, feature) AS INTEGER) AS rank FROM corr"""

SELECT_FEATURES_SQL = _correlation_sql(f"season <= {TRAIN_LAST_SEASON}") + f"""
SELECT feature, r, coalesce(abs(r) > {SELECTION_THRESHOLD}, false) AS selected FROM corr"""

_MATRIX_NAMES = FEATURES + [TARGET]
CORRELATION_MATRIX_SQL = "WITH " + MODEL_ROWS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_pearson_sql(f'CAST({a} AS DOUBLE)', f'CAST({b} AS DOUBLE)')} "
    f"AS r FROM model_rows" for a in _MATRIX_NAMES for b in _MATRIX_NAMES)

STANDARDIZE_FEATURES_SQL = "WITH " + MODEL_ROWS_CTE + f""",
stats AS (SELECT {', '.join(f'avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}' for c in FEATURES)}
          FROM known_rows WHERE season <= {TRAIN_LAST_SEASON})
SELECT game_id, team, CASE WHEN season <= {TRAIN_LAST_SEASON} THEN 'train' WHEN season = 2022 THEN 'validation'
                           ELSE 'test' END AS split,
       [{', '.join(f'({c} - m_{c}) / s_{c}' for c in FEATURES)}] AS z
FROM known_rows, stats WHERE season <= 2023"""

OVER_UNDER_ACCURACY_SQL = "WITH " + MODEL_ROWS_CTE.split(",\nknown_rows AS (")[0] + """
SELECT g.season, count(*) AS rows,
       avg(CASE WHEN (CASE WHEN p.pts_pregame_avg + o.pts_pregame_avg > g.adjusted_close THEN 1 ELSE 0 END)
                     = g.actual_over_under THEN 1.0 ELSE 0.0 END) AS accuracy
FROM graded g JOIN pregame p ON p.team = g.team AND p.game_date = g.game_date
JOIN pregame o ON o.team = g.opponent AND o.game_date = g.game_date
WHERE p.pts_pregame_avg IS NOT NULL AND o.pts_pregame_avg IS NOT NULL
GROUP BY g.season"""

GAME_SEQUENCES_SQL = "WITH " + GRADED_CTE + """,
g AS (SELECT gr.*, tg.pts, gr.total_score - (SELECT 0) AS ts,
             [CAST(tg.pts AS DOUBLE), CAST(o.pts AS DOUBLE), CAST(gr.total_score AS DOUBLE), gr.adjusted_close] AS step
      FROM graded gr JOIN team_games tg ON tg.team = gr.team AND tg.game_date = gr.game_date
      JOIN team_games o ON o.team = gr.opponent AND o.game_date = gr.game_date),
s AS (SELECT game_id, team, list(step) OVER (PARTITION BY team, season ORDER BY game_date
                                             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS history,
             CAST(total_score AS DOUBLE) AS label FROM g)
SELECT game_id, team, history, label FROM s WHERE len(history) = 3"""
