"""Queries over measured flowers (``flowers``): feature tables, splits, neighbours, trees, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import as_vector
from kestrel.operators import clustering, metrics, models, selection
from kestrel.operators import features as feat
from kestrel.operators import neighbors as nb
from kestrel.session import work_dir
from kestrel.sources.tables import FLOWER_FEATURES, flowers, labelled_flowers, measured_flowers


def flower_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(flower_id, features, species, label) with the class index of each species."""
    table, _ = feat.feature_table(measured_flowers(spark, data_dir), FLOWER_FEATURES, "species")
    return table.select("flower_id", "features", "species", "label")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of each measurement per species (unlabelled as its own group)."""
    return feat.feature_histograms(measured_flowers(spark, data_dir), FLOWER_FEATURES, "species", 20)


def feature_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 20 by 20 histograms of every two measurements per species (unlabelled as its own group)."""
    return feat.pair_histograms(measured_flowers(spark, data_dir), FLOWER_FEATURES, "species", 20)


def split_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flowers with ``features`` and a reproducible quarter ``split``."""
    df = labelled_flowers(spark, data_dir).withColumn("features", as_vector(FLOWER_FEATURES))
    return selection.split_test_train(df, "flower_id", seed=0, test_frac=0.25)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(flower_id, split): the first quarter in MD5 order is the test set."""
    return split_flowers(spark, data_dir).select("flower_id", "split")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(flower_id, split) into train, validation and test sets of about 60/15/25 percent."""
    return selection.split_three_way(labelled_flowers(spark, data_dir), "flower_id").select("flower_id", "split")


def shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four repeated draws of a half for training and a fifth for testing."""
    return selection.shuffle_splits(labelled_flowers(spark, data_dir), "flower_id", 4, 0, 0.5, 0.2)


_COMPLETE = "sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL"
_LABELLED = f"{_COMPLETE} AND species IS NOT NULL"

FLOWER_FEATURE_TABLE_SQL = f"""
WITH f AS (SELECT * FROM flowers WHERE {_COMPLETE}),
s AS (SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS label
      FROM (SELECT DISTINCT species FROM f WHERE species IS NOT NULL) d)
SELECT f.flower_id, [f.sepal_length, f.sepal_width, f.petal_length, f.petal_width] AS features, f.species, s.label
FROM f LEFT JOIN s ON f.species = s.species
"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH f AS (SELECT * FROM flowers WHERE {_COMPLETE}),
l AS (
  SELECT 'sepal_length' AS feature, species, sepal_length AS x FROM f UNION ALL
  SELECT 'sepal_width', species, sepal_width FROM f UNION ALL
  SELECT 'petal_length', species, petal_length FROM f UNION ALL
  SELECT 'petal_width', species, petal_width FROM f
),
b0 AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM l GROUP BY feature),
b AS (SELECT feature, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
w AS (SELECT feature, lo, (hi - lo) / 20 AS w FROM b),
c AS (
  SELECT l.feature, l.species, CAST(least(floor((l.x - w.lo) / w.w), 19) AS INTEGER) AS bin, count(*) AS n
  FROM l JOIN w USING (feature) GROUP BY ALL
),
g AS (SELECT DISTINCT species FROM f),
sp AS (SELECT w.feature, g.species, CAST(bins.b AS INTEGER) AS bin, w.lo, w.w FROM w CROSS JOIN g CROSS JOIN range(20) bins(b))
SELECT sp.feature, sp.species, sp.bin, sp.lo + sp.bin * sp.w AS lower, sp.lo + (sp.bin + 1) * sp.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM sp LEFT JOIN c ON c.feature = sp.feature AND c.species IS NOT DISTINCT FROM sp.species AND c.bin = sp.bin
"""

FLOWER_SPLIT_SQL = f"""
WITH f AS (SELECT * FROM flowers WHERE {_LABELLED}),
r AS (SELECT flower_id, row_number() OVER (ORDER BY md5('0:' || flower_id::VARCHAR), flower_id) - 1 AS rk,
             count(*) OVER () AS n FROM f)
SELECT flower_id, CASE WHEN rk < ceil(n / 4) THEN 'test' ELSE 'train' END AS split FROM r
"""

THREE_WAY_SPLIT_SQL = f"""
WITH f AS (SELECT * FROM flowers WHERE {_LABELLED}),
r AS (SELECT flower_id, row_number() OVER (ORDER BY md5('0:' || flower_id::VARCHAR), flower_id) - 1 AS rk,
             count(*) OVER () AS n FROM f),
t AS (SELECT *, ceil(n / 4) AS t FROM r)
SELECT flower_id, CASE WHEN rk < t THEN 'test' WHEN rk < t + ceil((n - t) / 5) THEN 'validation' ELSE 'train' END AS split FROM t
"""

SHUFFLE_SPLITS_SQL = f"""
WITH f AS (SELECT flower_id FROM flowers WHERE {_LABELLED}),
c AS (SELECT s.s AS split, f.flower_id FROM f CROSS JOIN range(4) s(s)),
r AS (SELECT split, flower_id,
             row_number() OVER (PARTITION BY split ORDER BY md5('0:' || split::VARCHAR || ':' || flower_id::VARCHAR), flower_id) - 1 AS rk,
             count(*) OVER (PARTITION BY split) AS n FROM c),
o AS (SELECT split, flower_id, CASE WHEN rk < ceil(0.2 * n) THEN 'test' WHEN rk < ceil(0.2 * n) + floor(0.5 * n) THEN 'train' END AS role FROM r)
SELECT CAST(split AS INTEGER) AS split, flower_id, role FROM o WHERE role IS NOT NULL
"""


def _knn_parts(spark: SparkSession, data_dir: str):
    df = split_flowers(spark, data_dir).persist()
    return df.where(F.col("split") == "test"), df.where(F.col("split") == "train")


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every test flower, its k nearest training flowers in (distance, id) order."""
    test, train = _knn_parts(spark, data_dir)
    return nb.knn_join(test, train, k, 4, "flower_id", "flower_id").select(
        "query_id", "rank", "neighbour_id", "distance"
    )


def _classified(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    test, train = _knn_parts(spark, data_dir)
    neigh = nb.knn_join(test, train, k, 4, "flower_id", "flower_id", carry=["species"])
    pred = nb.vote(neigh, "species", k)
    return pred.join(test.select(F.col("flower_id").alias("query_id"), "species"), "query_id")


def knn_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """(flower_id, predicted, vote_share): majority species of the 3 nearest training flowers."""
    return _classified(spark, data_dir, k).select(F.col("query_id").alias("flower_id"), "predicted", "vote_share")


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_test, accuracy) of the three-neighbour species predictions."""
    return metrics.accuracy(_classified(spark, data_dir, 3), "species", "predicted")


def flower_knn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole first-notebook job: vectors, split, one-neighbour predictions, test accuracy, written."""
    out = work_dir(spark, "flower_knn_job")
    split_flowers(spark, data_dir).select("flower_id", "split").write.parquet(f"{out}/split")
    pred = _classified(spark, data_dir, 1)
    pred.select(F.col("query_id").alias("flower_id"), "predicted", "species").write.parquet(f"{out}/predictions")
    acc = metrics.accuracy(spark.read.parquet(f"{out}/predictions"), "species", "predicted")
    acc.write.parquet(f"{out}/accuracy")
    return spark.read.parquet(f"{out}/accuracy")


def _petal_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        split_flowers(spark, data_dir)
        .where(F.col("split") == "train")
        .select("flower_id", "species", F.array("petal_length", "petal_width").alias("features"))
    )


def decision_grid(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """One-neighbour species prediction on a steps x steps grid over the petal measurements."""
    train = _petal_train(spark, data_dir).persist()
    b = train.select(F.col("features")[0].alias("x"), F.col("features")[1].alias("y")).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
    ).collect()[0]
    pooled = train.select(F.explode("features").alias("v")).agg(F.stddev_pop("v")).collect()[0][0]
    eps = pooled / 2.0
    x_lo, x_hi, y_lo, y_hi = b["x0"] - eps, b["x1"] + eps, b["y0"] - eps, b["y1"] + eps
    pts = spark.range(steps * steps).select(
        (F.col("id") / steps).cast("int").alias("gx"), (F.col("id") % steps).cast("int").alias("gy"), F.col("id")
    )
    last = float(steps - 1)
    pts = pts.select(
        "id", "gx", "gy",
        (F.lit(x_lo) + F.col("gx") * F.lit((x_hi - x_lo)) / F.lit(last)).alias("x"),
        (F.lit(y_lo) + F.col("gy") * F.lit((y_hi - y_lo)) / F.lit(last)).alias("y"),
    ).withColumn("features", F.array("x", "y"))
    neigh = nb.knn_join(pts, train, 1, 2, "id", "flower_id", carry=["species"])
    return pts.join(neigh.select(F.col("query_id").alias("id"), F.col("species").alias("predicted")), "id").select(
        "gx", "gy", "x", "y", "predicted"
    )


def grid_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with an edge neighbour of a different predicted species."""
    return metrics.grid_borders(decision_grid(spark, data_dir))


def kernel_density(spark: SparkSession, data_dir: str, bandwidth: float = 0.5) -> DataFrame:
    """Log Gaussian kernel density of each species' training flowers at every test flower."""
    df = split_flowers(spark, data_dir).select(
        "flower_id", "species", "split", F.array("petal_length", "petal_width").alias("features")
    ).persist()
    test, train = df.where(F.col("split") == "test"), df.where(F.col("split") == "train")
    return clustering.kernel_density(test, train, "flower_id", "species", 2, bandwidth).select(
        "flower_id", "species", "log_density"
    )


def density_boundary(spark: SparkSession, data_dir: str, bandwidth: float = 0.5) -> DataFrame:
    """The density level that outlines each species on the petal measurements, from a fifth of the way between its own
    sparsest flower and the densest flower of any other species. Species with a single flower have no row."""
    rows = flowers(spark, data_dir).where("petal_length is not null and petal_width is not null and species is not null")
    rows = rows.select("flower_id", "species", F.array("petal_length", "petal_width").cast("array<double>").alias("features")).persist()
    several = rows.groupBy("species").count().where("count > 1").select("species")
    found = clustering.density_range(rows, "flower_id", "species", bandwidth).join(several, "species", "left_semi")
    return found.withColumn("level", 0.8 * F.col("inside") + 0.2 * F.col("outside"))


_KNN_BASE = f"""
f AS (SELECT *, [sepal_length, sepal_width, petal_length, petal_width] AS v FROM flowers WHERE {_LABELLED}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('0:' || flower_id::VARCHAR), flower_id) - 1 AS rk, count(*) OVER () AS n FROM f),
te AS (SELECT * FROM r WHERE rk < ceil(n / 4)),
tr AS (SELECT * FROM r WHERE rk >= ceil(n / 4)),
d AS (
  SELECT te.flower_id AS query_id, tr.flower_id AS neighbour_id, tr.species AS nspecies, te.species AS species,
         round(sqrt((te.v[1] - tr.v[1]) * (te.v[1] - tr.v[1]) + (te.v[2] - tr.v[2]) * (te.v[2] - tr.v[2])
                    + (te.v[3] - tr.v[3]) * (te.v[3] - tr.v[3]) + (te.v[4] - tr.v[4]) * (te.v[4] - tr.v[4])), 9) AS distance
  FROM te, tr
),
nn AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank FROM d)
"""

KNN_NEIGHBOURS_SQL = f"""
WITH {_KNN_BASE}
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM nn WHERE rank <= 3
"""

_KNN_VOTES = f"""
WITH {_KNN_BASE},
v AS (SELECT query_id, species, nspecies, count(*) AS votes FROM nn WHERE rank <= {{k}} GROUP BY ALL),
p AS (SELECT query_id, species, nspecies AS predicted, votes,
             row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, nspecies) AS o FROM v)
"""

KNN_CLASSIFY_SQL = _KNN_VOTES.format(k=3) + "SELECT query_id AS flower_id, predicted, votes / 3 AS vote_share FROM p WHERE o = 1"

CLASSIFIER_ACCURACY_SQL = _KNN_VOTES.format(k=3) + """
SELECT CAST(count(*) AS BIGINT) AS n_test, avg(CASE WHEN predicted = species THEN 1.0 ELSE 0.0 END) AS accuracy FROM p WHERE o = 1
"""

FLOWER_KNN_JOB_SQL = _KNN_VOTES.format(k=1) + """
SELECT CAST(count(*) AS BIGINT) AS n_test, avg(CASE WHEN predicted = species THEN 1.0 ELSE 0.0 END) AS accuracy FROM p WHERE o = 1
"""

_GRID_BASE = f"""
f AS (SELECT * FROM flowers WHERE {_LABELLED}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('0:' || flower_id::VARCHAR), flower_id) - 1 AS rk, count(*) OVER () AS n FROM f),
tr AS (SELECT flower_id, species, petal_length AS px, petal_width AS py FROM r WHERE rk >= ceil(n / 4)),
e AS (SELECT stddev_pop(v) / 2 AS eps FROM (SELECT px AS v FROM tr UNION ALL SELECT py FROM tr) u),
b AS (SELECT min(px) - eps AS x0, max(px) + eps AS x1, min(py) - eps AS y0, max(py) + eps AS y1 FROM tr, e GROUP BY eps),
g AS (SELECT CAST(gx.i AS INTEGER) AS gx, CAST(gy.i AS INTEGER) AS gy, x0 + gx.i * (x1 - x0) / 99 AS x, y0 + gy.i * (y1 - y0) / 99 AS y
      FROM b, range(100) gx(i), range(100) gy(i)),
d AS (SELECT g.gx, g.gy, g.x, g.y, tr.species,
             row_number() OVER (PARTITION BY g.gx, g.gy ORDER BY round(sqrt((g.x - tr.px) * (g.x - tr.px) + (g.y - tr.py) * (g.y - tr.py)), 9), tr.flower_id) AS o
      FROM g, tr),
p AS (SELECT gx, gy, x, y, species AS predicted FROM d WHERE o = 1)
"""

DECISION_GRID_SQL = f"WITH {_GRID_BASE} SELECT gx, gy, x, y, predicted FROM p"

GRID_BORDERS_SQL = f"""
WITH {_GRID_BASE}
SELECT a.gx, a.gy, a.predicted FROM p a
WHERE EXISTS (SELECT 1 FROM p b WHERE abs(a.gx - b.gx) + abs(a.gy - b.gy) = 1 AND a.predicted <> b.predicted)
"""

KERNEL_DENSITY_SQL = f"""
WITH f AS (SELECT * FROM flowers WHERE {_LABELLED}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('0:' || flower_id::VARCHAR), flower_id) - 1 AS rk, count(*) OVER () AS n FROM f),
te AS (SELECT * FROM r WHERE rk < ceil(n / 4)),
tr AS (SELECT * FROM r WHERE rk >= ceil(n / 4)),
e AS (SELECT te.flower_id, tr.species,
             -((te.petal_length - tr.petal_length) ^ 2 + (te.petal_width - tr.petal_width) ^ 2) / (2 * 0.25) AS z FROM te, tr),
m AS (SELECT flower_id, species, max(z) AS mz, count(*) AS k, sum(0) AS s0 FROM e GROUP BY ALL)
SELECT e.flower_id, e.species, m.mz + ln(sum(exp(e.z - m.mz))) - ln(m.k) - ln(2 * pi() * 0.25) AS log_density
FROM e JOIN m USING (flower_id, species) GROUP BY e.flower_id, e.species, m.mz, m.k
"""


def _tree_data(spark: SparkSession, data_dir: str):
    df, classes = feat.feature_table(split_flowers(spark, data_dir).drop("features"), FLOWER_FEATURES, "species")
    return df.persist(), classes


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted species and leaf of every test flower for Gini trees of depth 1, 2 and 9."""
    df, classes = _tree_data(spark, data_dir)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    names = F.array(*[F.lit(c) for c in classes])
    parts = []
    for depth in TREE_DEPTHS:
        model = models.decision_tree(train, "features", "label", depth)
        pred = models.tree_predict(model, test, "features")
        parts.append(
            pred.select(
                F.lit(depth).alias("max_depth"),
                "flower_id",
                F.element_at(names, F.col("prediction") + 1).alias("predicted"),
                "leaf",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity reduction credited to each measurement in the depth-9 tree."""
    df, _ = _tree_data(spark, data_dir)
    model = models.decision_tree(df.where(F.col("split") == "train"), "features", "label", 9)
    imp = model.featureImportances.toArray()
    return spark.createDataFrame(
        [(name, float(imp[i])) for i, name in enumerate(FLOWER_FEATURES)], "feature string, importance double"
    )


def _kmeans(spark: SparkSession, data_dir: str, k: int):
    """Measured flowers with ``features``, and their k-means run."""
    df = measured_flowers(spark, data_dir).withColumn("features", as_vector(FLOWER_FEATURES)).persist()
    init = clustering.first_distinct_vectors(df, "features", "flower_id", k, seed=0)
    return df, clustering.lloyd(df, "features", 4, init, max_steps=300)


def cluster_exemplars(spark: SparkSession, data_dir: str, k: int = 3, n: int = 5) -> DataFrame:
    """The ``n`` flowers nearest to and farthest from the centre of each k-means cluster."""
    df, run = _kmeans(spark, data_dir, k)
    return clustering.exemplars(clustering.assign_real(df, "features", run.centres), "flower_id", n, digits=9)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Lloyd k-means of the measurements from the first k distinct vectors in MD5 order."""
    df, run = _kmeans(spark, data_dir, k)
    out = work_dir(spark, "kmeans_fit")
    spark.createDataFrame(
        [(i, c, run.steps, run.converged) for i, c in enumerate(run.centres)],
        "cluster int, center array<double>, steps int, converged boolean",
    ).write.parquet(f"{out}/centres")
    a = clustering.assign_real(df, "features", run.centres)
    return a.select("flower_id", F.col("cluster").cast("int"), F.sqrt("d2").alias("distance"))


def density_clusters(spark: SparkSession, data_dir: str, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Density-based clusters on petal length and width; core rows marked, noise as -1."""
    pts = flowers(spark, data_dir).where(F.col("petal_length").isNotNull() & F.col("petal_width").isNotNull())
    pts = pts.select("flower_id", F.array("petal_length", "petal_width").alias("features"))
    return clustering.dbscan(pts, "flower_id", eps * eps + 1e-9, min_samples)


def ward_clusters(spark: SparkSession, data_dir: str, n_clusters: int = 3) -> DataFrame:
    """Ward clustering of the four measurements, with labels and sizes at the cuts into 1 .. ``n_clusters``.

    The tree is built over all flowers. ``cluster`` is the smallest flower_id in a cluster.
    """
    df = measured_flowers(spark, data_dir).select("flower_id", as_vector(FLOWER_FEATURES).alias("features"))
    cuts = clustering.ward_cuts(df, "flower_id", len(FLOWER_FEATURES), n_clusters).persist()
    size = cuts.groupBy("n_clusters", "cluster").agg(F.count("*").alias("cluster_size"))
    return cuts.join(F.broadcast(size), ["n_clusters", "cluster"]).select("n_clusters", "flower_id", "cluster", "cluster_size")


TREE_DEPTHS = [1, 2, 9]

# Joint bins of each two measurements, in DuckDB; null species are one group.
FEATURE_PAIR_HISTOGRAMS_SQL = f"""
WITH f AS (SELECT * FROM flowers WHERE {_COMPLETE}),
l AS (UNPIVOT (SELECT flower_id, species, sepal_length, sepal_width, petal_length, petal_width FROM f)
      ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE x),
b AS (SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
      CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
      list_position(['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], feature) AS pos FROM l GROUP BY feature),
p AS (SELECT flower_id, species, feature, pos, CAST(least(floor((x - lo) / ((hi - lo) / 20)), 19) AS INTEGER) AS bin FROM l JOIN b USING (feature)),
c AS (SELECT x.feature AS fx, y.feature AS fy, x.species AS s, x.bin AS cx, y.bin AS cy, count(*) AS n
      FROM p x JOIN p y ON x.flower_id = y.flower_id AND x.pos < y.pos GROUP BY ALL),
e AS (SELECT x.feature AS fx, y.feature AS fy, s.species AS s, u.i AS cx, v.i AS cy FROM b x JOIN b y ON x.pos < y.pos,
      (SELECT DISTINCT species FROM f) s, range(20) u(i), range(20) v(i))
SELECT e.fx AS feature_x, e.fy AS feature_y, e.s AS species, CAST(e.cx AS INTEGER) AS bin_x, CAST(e.cy AS INTEGER) AS bin_y, coalesce(n, 0) AS n
FROM e LEFT JOIN c ON e.fx = c.fx AND e.fy = c.fy AND e.s IS NOT DISTINCT FROM c.s AND e.cx = c.cx AND e.cy = c.cy
"""

DENSITY_BOUNDARY_SQL = """
WITH f AS (
  SELECT flower_id, species, petal_length AS x, petal_width AS y FROM flowers
  WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL AND species IS NOT NULL
),
z AS (SELECT s.species, q.flower_id, q.species = s.species AS own, -((q.x - s.x) ^ 2 + (q.y - s.y) ^ 2) / 0.5 AS z FROM f q, f s),
m AS (SELECT *, max(z) OVER (PARTITION BY species, flower_id) AS top FROM z),
d AS (
  SELECT species, flower_id, own, any_value(top) + ln(sum(exp(z - top)) / count(*) / (0.5 * pi())) AS density, count(*) AS n
  FROM m GROUP BY species, flower_id, own
),
r AS (SELECT species, min(density) FILTER (own) AS inside, max(density) FILTER (NOT own) AS outside FROM d WHERE n > 1 GROUP BY species)
SELECT species, inside, outside, 0.8 * inside + 0.2 * outside AS level FROM r
"""
