"""Time-use survey roll-up queries over ``survey_responses``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import survey as ops
from kestrel.session import work_dir
from kestrel.sources.survey import read_survey


def survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent: labels and hours of needs, work and other activities."""
    return ops.survey_summary(read_survey(spark, data_dir))


def survey_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole survey job: check the schema, classify columns, summarise, group, write sorted."""
    grouped = ops.survey_grouped(ops.survey_summary(read_survey(spark, data_dir)))
    out = work_dir(spark, "survey_rollup_job")
    grouped.coalesce(1).write.parquet(f"{out}/grouped")
    return spark.read.parquet(f"{out}/grouped")


def survey_grouped_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up as one SQL statement over a registered view of the summary."""
    view = f"survey_summary_{uuid.uuid4().hex[:8]}"
    return ops.survey_grouped_sql(ops.survey_summary(read_survey(spark, data_dir)), view)


def survey_grouped_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up over summary rows validated against the declared record type."""
    return ops.survey_grouped_typed(ops.survey_summary(read_survey(spark, data_dir)))


def activity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: who does each surveyed activity and for how long, by working status; written as a table."""
    out = work_dir(spark, "activity_profile_job")
    ops.activity_profile(read_survey(spark, data_dir)).write.parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


# Per-respondent summary in DuckDB; columns are classified by prefix regexes (first match wins).
SURVEY_SUMMARY_SQL = """
SELECT DISTINCT tucaseid,
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage >= 15 AND teage <= 22 THEN 'young' WHEN teage >= 23 AND teage <= 55 THEN 'active' ELSE 'elder' END AS age,
  coalesce(list_sum(list_value(*COLUMNS('^(t01|t03|t11|t1801|t1803)'))), 0) / 60 AS primaryNeeds,
  coalesce(list_sum(list_value(*COLUMNS('^(t05|t1805)'))), 0) / 60 AS work,
  coalesce(list_sum(list_value(*COLUMNS('^(t02|t04|t06|t07|t08|t09|t10|t12|t13|t14|t15|t16)|^t18(0[^135]|[1-9])'))), 0) / 60 AS other
FROM survey_responses WHERE telfs <= 4
"""

SURVEY_GROUPED_SQL = f"""
SELECT working, sex, age, round(avg(primaryNeeds), 1) AS primaryNeeds, round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM ({SURVEY_SUMMARY_SQL}) s GROUP BY working, sex, age ORDER BY working, sex, age
"""

ACTIVITY_PROFILE_SQL = """
WITH r AS (
  SELECT DISTINCT tucaseid, CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working, tufinlwgt AS w,
         COLUMNS('^t[0-9]{6}$')
  FROM survey_responses WHERE telfs <= 4 AND tufinlwgt IS NOT NULL
),
u AS (FROM r UNPIVOT INCLUDE NULLS (m FOR activity IN (COLUMNS('^t[0-9]{6}$'))))
SELECT activity, working, count(*) FILTER (m > 0) AS n_people,
       coalesce(sum(w) FILTER (m > 0), 0) / nullif(sum(w), 0) AS participation,
       sum(w * coalesce(m, 0)) / nullif(sum(w), 0) AS mean_minutes
FROM u GROUP BY activity, working
"""
