"""The six source tables of the ranking and education data set, and the lists and reports beside them.

Each table is stored as ``<folder>/<name>.parquet``. The declared schemas are
used when the same tables arrive as CSV, so that no inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
}


def _schema(spec: str) -> StructType:
    """StructType from "name TYPE, name TYPE, ..." (all columns nullable)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

TABLES = (
    "cwur_rankings",
    "times_rankings",
    "shanghai_rankings",
    "expenditure_panel",
    "attainment_panel",
    "school_country",
)

# Spending reports marked by block, subject names as the Times rankings print them, and country spellings.
OTHER_TABLES = ("expenditure_blocks", "subject_names", "country_aliases")

# Year columns of the attainment panel, in table order.
ATTAINMENT_YEARS = tuple(
    f"y{y}" for y in (1985, 1986, 1987, 1990, 1991, 1992, 1993, *range(1995, 2014), 2015)
)

# Year columns of the expenditure panel, in table order.
EXPENDITURE_YEARS = ("y1995", "y2000", "y2005", "y2009", "y2010", "y2011")

SCHEMAS: dict[str, StructType] = {
    "cwur_rankings": _schema(
        "world_rank INT, institution STRING, country STRING, national_rank INT, "
        "quality_of_education INT, alumni_employment INT, quality_of_faculty INT, "
        "publications INT, influence INT, citations INT, broad_impact DOUBLE, patents INT, "
        "score DOUBLE, year INT, loaded_at TIMESTAMP"
    ),
    "times_rankings": _schema(
        "world_rank STRING, university_name STRING, country STRING, teaching DOUBLE, "
        "international STRING, research DOUBLE, citations DOUBLE, income STRING, "
        "total_score STRING, num_students STRING, student_staff_ratio DOUBLE, "
        "international_students STRING, female_male_ratio STRING, subjects_offered STRING, year INT"
    ),
    "shanghai_rankings": _schema(
        "world_rank STRING, university_name STRING, national_rank STRING, total_score DOUBLE, "
        "alumni DOUBLE, award DOUBLE, hici DOUBLE, ns DOUBLE, pub DOUBLE, pcp DOUBLE, year INT"
    ),
    "expenditure_panel": _schema(
        "country STRING, institute_type STRING, direct_expenditure_type STRING, "
        + ", ".join(f"{y} DOUBLE" for y in EXPENDITURE_YEARS)
    ),
    "attainment_panel": _schema(
        "country_name STRING, country_code STRING, series_name STRING, series_code STRING, "
        + ", ".join(f"{y} STRING" for y in ATTAINMENT_YEARS)
    ),
    "school_country": _schema("school_name STRING, country STRING"),
    "expenditure_blocks": _schema(
        "block_id BIGINT, country STRING, institute_type STRING, direct_expenditure_type STRING, "
        + ", ".join(f"{y} DOUBLE" for y in EXPENDITURE_YEARS)
    ),
    "subject_names": _schema("subject STRING"),
    "country_aliases": _schema("spelling STRING, country STRING"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def with_column(table: str, name: str, kind: str) -> StructType:
    """A copy of a table's declared schema with one more column (the shared schema is never changed)."""
    return StructType(list(SCHEMAS[table].fields)).add(name, _TYPES[kind.upper()])
