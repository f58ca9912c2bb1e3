"""Wide time-use survey roll-up: activity minutes summed into hour groups and averaged.

Columns are assigned to the first group whose prefix starts their name; the rest are ignored.
Per-row sums are built as balanced trees of ``+`` so the expression depth stays logarithmic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Activity-code prefixes of the three groups, tried in this order; first match wins.
PRIMARY_NEEDS = ["t01", "t03", "t11", "t1801", "t1803"]
WORK = ["t05", "t1805"]
OTHER = ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18"]

SUMMARY_TYPE = T.StructType(
    [
        T.StructField("working", T.StringType(), False),
        T.StructField("sex", T.StringType(), False),
        T.StructField("age", T.StringType(), False),
        T.StructField("primaryNeeds", T.DoubleType(), False),
        T.StructField("work", T.DoubleType(), False),
        T.StructField("other", T.DoubleType(), False),
    ]
)
KEYS = ["working", "sex", "age"]
HOURS = ["primaryNeeds", "work", "other"]


def check_wide_schema(df: DataFrame, id_col: str = "tucaseid") -> None:
    """The first column is the string id and every other column is double."""
    fields = df.schema.fields
    if not fields or fields[0].name != id_col or not isinstance(fields[0].dataType, T.StringType):
        raise ValueError(f"first column must be string {id_col}")
    bad = [f.name for f in fields[1:] if not isinstance(f.dataType, T.DoubleType)]
    if bad:
        raise ValueError(f"columns must be double: {bad}")


def classify_columns(names: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
    """(primary needs, work, other) column names by first matching prefix group."""
    groups: tuple[list[str], list[str], list[str]] = ([], [], [])
    for name in names:
        for g, prefixes in enumerate((PRIMARY_NEEDS, WORK, OTHER)):
            if any(name.startswith(p) for p in prefixes):
                groups[g].append(name)
                break
    return groups


def balanced_sum(terms: Sequence[Column]) -> Column:
    if not terms:
        return F.lit(0.0)
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return balanced_sum(terms[:mid]) + balanced_sum(terms[mid:])


def hours(columns: Sequence[str]) -> Column:
    """Sum of minute columns (null cells as 0) in hours."""
    return balanced_sum([F.coalesce(F.col(c), F.lit(0.0)) for c in columns]) / F.lit(60.0)


def working_label(telfs: Column) -> Column:
    return F.when((telfs >= 1) & (telfs < 3), F.lit("working")).otherwise(F.lit("not working"))


def sex_label(tesex: Column) -> Column:
    return F.when(tesex == 1, F.lit("male")).otherwise(F.lit("female"))


def age_label(teage: Column) -> Column:
    return (
        F.when((teage >= 15) & (teage <= 22), F.lit("young"))
        .when((teage >= 23) & (teage <= 55), F.lit("active"))
        .otherwise(F.lit("elder"))
    )


def survey_summary(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Per respondent with telfs <= 4: labels and hours of needs, work and other activities.

    Rows sharing an id are copies, so duplicates are removed on the narrow projection
    (id, labels, three sums) instead of the full wide row.
    """
    primary, work, other = classify_columns(df.columns)
    return (
        df.where(F.col("telfs") <= 4)
        .select(
            F.col(id_col),
            working_label(F.col("telfs")).alias("working"),
            sex_label(F.col("tesex")).alias("sex"),
            age_label(F.col("teage")).alias("age"),
            hours(primary).alias("primaryNeeds"),
            hours(work).alias("work"),
            hours(other).alias("other"),
        )
        .dropDuplicates([id_col])
    )


def activity_profile(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """(activity, working, n_people, participation, mean_minutes) for every activity column and working status.

    Activities are the columns named ``t`` and six digits. Shares and means are weighted by ``tufinlwgt`` and
    null where a group's weights sum to 0. All sums of a respondent travel as one vector, so the work on a row
    grows with the columns but no row is multiplied.
    """
    names = [c for c in df.columns if re.fullmatch(r"t[0-9]{6}", c)]
    kept = df.where("telfs <= 4 and tufinlwgt is not null").dropDuplicates([id_col])
    minutes = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in names]).cast("array<double>")
    rows = kept.select(working_label(F.col("telfs")).alias("working"), F.col("tufinlwgt").alias("w"), minutes.alias("m"))
    does = lambda value: F.transform("m", lambda x: F.when(x > 0, value).otherwise(0.0))
    sums = F.concat(F.array("w"), does(F.lit(1.0)), does(F.col("w")), F.transform("m", lambda x: x * F.col("w")))
    total = rows.groupBy("working").agg(Summarizer.sum(array_to_vector(sums)).alias("s"))
    total = total.select("working", vector_to_array("s").alias("s"))
    each = total.select("working", "s", F.posexplode(F.array(*[F.lit(c) for c in names]).cast("array<string>")).alias("k", "activity"))
    part = lambda block: F.get("s", F.col("k") + 1 + block * len(names))
    weights = F.get("s", F.lit(0))
    return each.select(
        "activity", "working", part(0).cast("long").alias("n_people"),
        F.when(weights != 0, part(1) / weights).alias("participation"),
        F.when(weights != 0, part(2) / weights).alias("mean_minutes"),
    )


def survey_grouped(summary: DataFrame) -> DataFrame:
    """Mean hours by (working, sex, age), rounded half up to one decimal, sorted by key."""
    return (
        summary.groupBy(*KEYS)
        .agg(*[F.round(F.avg(c), 1).alias(c) for c in HOURS])
        .orderBy(*KEYS)
    )


GROUPED_SQL = """
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM {view}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def survey_grouped_sql(summary: DataFrame, view: str = "survey_summary") -> DataFrame:
    """The same roll-up as one SQL statement over a registered view of the summary."""
    summary.createOrReplaceTempView(view)
    return summary.sparkSession.sql(GROUPED_SQL.format(view=view))


def check_record_type(df: DataFrame, schema: T.StructType = SUMMARY_TYPE) -> DataFrame:
    """Conform rows to a declared record type; a null in a non-nullable field fails the job."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    bad = F.lit(False)
    for f in schema.fields:
        if not f.nullable:
            bad = bad | F.col(f.name).isNull()
    checked = typed.where(F.coalesce(F.assert_true(~bad, F.lit("row does not fit the record type")), F.lit(True)))
    return checked


def survey_grouped_typed(summary: DataFrame) -> DataFrame:
    """The roll-up over rows validated against the summary record type."""
    rows = check_record_type(summary)
    return survey_grouped(rows)
