"""Topics, forecasts and reports, against values worked out independently."""

import random

import duckdb
import numpy as np

from kestrel.functions.vectors import as_vector
from kestrel.plans import biopsies, flowers, houses, trips
from kestrel.sources.tables import FLOWER_FEATURES, HOUSE_FEATURES


def test_forecast_equals_ridge_solved_directly(spark, sf0001):
    series = trips.trip_resample_job(spark, sf0001).toPandas().sort_values("bucket_start", ignore_index=True)
    day, slot = series.bucket_start.dt.weekday.to_numpy(), series.bucket_start.dt.hour.to_numpy() // 3
    x = np.hstack([np.eye(7)[day], np.eye(8)[slot], np.eye(56)[day * 8 + slot]])
    cut = 3 * len(series) // 4
    # The intercept is a last column without a penalty.
    a, y = np.hstack([x, np.ones((len(x), 1))]), series.n_trips.to_numpy(float)
    penalty = np.diag([1.0] * 71 + [0.0])
    w = np.linalg.solve(a[:cut].T @ a[:cut] + penalty, a[:cut].T @ y[:cut])
    got = trips.trip_forecast_job(spark, sf0001).toPandas().sort_values("bucket_start", ignore_index=True)
    assert (got.bucket_start == series.bucket_start[cut:].to_numpy()).all() and (got.n_trips == y[cut:]).all()
    assert np.allclose(got.predicted, a[cut:] @ w)


def test_exemplars_are_the_nearest_and_farthest_members(spark, sf0001):
    data = flowers.measured_flowers(spark, sf0001).withColumn("features", as_vector(FLOWER_FEATURES)).toPandas()
    assigned = flowers.kmeans_fit(spark, sf0001).toPandas()
    x, got = np.stack(data.features.to_numpy()), flowers.cluster_exemplars(spark, sf0001).toPandas()
    cluster = assigned.set_index("flower_id").cluster.loc[data.flower_id].to_numpy()
    for c in range(3):
        distance = np.linalg.norm(x[cluster == c] - x[cluster == c].mean(axis=0), axis=1)
        members = sorted(zip(distance.round(9), data.flower_id[cluster == c]))
        far = sorted(((-d, i) for d, i in members))
        for kind, want in (("nearest", members), ("farthest", far)):
            own = got[(got.cluster == c) & (got.kind == kind)].sort_values("rank")
            assert own.flower_id.tolist() == [i for _, i in want[:5]]


def test_logistic_confusion_counts_the_test_part(spark, sf0001):
    counts = {(r.actual, r.predicted): r.n for r in biopsies.confusion_counts_logistic(spark, sf0001).collect()}
    total = duckdb.sql(f"SELECT diagnosis, ceil(count(DISTINCT biopsy_id) / 4) FROM '{sf0001}/biopsies.parquet' GROUP BY 1").fetchall()
    assert {y: counts[y, 0] + counts[y, 1] for y in (0, 1)} == dict(total)
    at_zero = biopsies.threshold_counts(spark, sf0001).where("kind = 'margin' AND threshold = 0").first()
    assert (at_zero.tn, at_zero.fp, at_zero.fn, at_zero.tp) == (counts[0, 0], counts[0, 1], counts[1, 0], counts[1, 1])
    assert counts[0, 0] + counts[1, 1] > 0.9 * sum(counts.values())


def test_valuation_equals_models_fitted_directly(spark, sf0001):
    sold = houses.kfold_assign(spark, sf0001).toPandas().set_index("house_id").fold
    data = duckdb.sql(f"SELECT * FROM '{sf0001}/houses.parquet'").df().dropna(subset=HOUSE_FEATURES).set_index("house_id")
    x, fold = data[HOUSE_FEATURES].to_numpy(float), sold.reindex(data.index).to_numpy()
    first, second = np.triu_indices(x.shape[1])

    def predict(train, alpha):
        lo, hi = x[train].min(axis=0), x[train].max(axis=0)
        z = (x - lo) / np.where(hi == lo, np.inf, hi - lo)
        z = np.hstack([z, z[:, first] * z[:, second]])
        mean, y = z[train].mean(axis=0), data.price[train]
        c = z[train] - mean
        return y.mean() + (z - mean) @ np.linalg.solve(c.T @ c + alpha * np.eye(c.shape[1]), c.T @ (y - y.mean()))

    def r2(alpha):
        scores = []
        for f in range(5):
            held = fold == f
            y = data.price[held]
            scores.append(1 - ((y - predict((fold != f) & ~np.isnan(fold), alpha)[held]) ** 2).sum() / ((y - y.mean()) ** 2).sum())
        return np.mean(scores)

    best = max(houses.ALPHAS, key=r2)
    want = predict(~np.isnan(fold), best)
    for f in range(5):
        want[fold == f] = predict((fold != f) & ~np.isnan(fold), best)[fold == f]
    got = houses.house_valuation_job(spark, sf0001).toPandas().set_index("house_id").loc[data.index]
    assert len(got) == len(data) and np.allclose(got.predicted, want, rtol=1e-6, atol=1e-6)
    assert got.price.equals(data.price)


def test_score_grid_shows_the_best_model(spark, sf0001):
    scores = biopsies.pca_scores(spark, sf0001).join(biopsies.stratified_split(spark, sf0001), "biopsy_id").toPandas()
    x, y = scores[["pc1", "pc2"]].to_numpy(), np.where(scores.diagnosis == 1, 1.0, -1.0)
    grid = biopsies.score_grid(spark, sf0001).toPandas().sort_values(["gx", "gy"])
    assert len(grid) == 10_000 and np.allclose(grid.probability, 1 / (1 + np.exp(-grid.margin)))
    for axis, column in enumerate("xy"):
        assert np.isclose(grid[column].min(), x[:, axis].min() - x.std() / 2) and np.isclose(grid[column].max(), x[:, axis].max() + x.std() / 2)
    # The margin is linear, so three cells give the model back; at its minimum the objective has no slope.
    a = np.column_stack([grid.x, grid.y, np.ones(len(grid))])
    w = np.linalg.lstsq(a, grid.margin, rcond=None)[0]
    pull = -y / (1 + np.exp(y * (x @ w[:2] + w[2])))
    assert np.allclose([*(w[:2] + pull @ x), pull.sum()], 0, atol=1e-3)
