"""Readers for the measurement tables used by the learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import spread, table_path

# Flower measurements in feature order.
FLOWER_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# House features in feature order; price is the regression target.
HOUSE_FEATURES = [
    "crime_rate", "large_lot_share", "industry_share", "by_river", "nox_ppm", "rooms", "old_share",
    "job_distance", "highway_index", "tax_rate", "pupil_teacher", "low_income_share", "noise_db",
]
BIOPSY_DIM = 30
FACE_DIM = 432


def _all_present(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "flowers")))


def measured_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers with all four measurements; unlabelled rows kept."""
    return flowers(spark, data_dir).where(_all_present(FLOWER_FEATURES))


def labelled_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers with all four measurements and a species."""
    return measured_flowers(spark, data_dir).where(F.col("species").isNotNull())


def biopsies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct biopsies; rows sharing an id are copies, so one row per id is kept."""
    return spread(spark.read.parquet(table_path(data_dir, "biopsies"))).dropDuplicates(["biopsy_id"])


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "houses")))


def complete_houses(spark: SparkSession, data_dir: str, with_price: bool = True) -> DataFrame:
    """Houses with all 13 features (and a price, unless ``with_price`` is false)."""
    cols = HOUSE_FEATURES + (["price"] if with_price else [])
    return houses(spark, data_dir).where(_all_present(cols))


def faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face images with pixels as ``array<double>``."""
    return spread(spark.read.parquet(table_path(data_dir, "faces"))).withColumn(
        "pixels", F.col("pixels").cast("array<double>")
    )
