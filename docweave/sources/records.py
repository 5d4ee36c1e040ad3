"""Record files: dictionaries and lists of them as JSON lines.

Record input is always read under a declared schema, never inferred, so a
file with a missing or extra key yields the same columns and types as the
database extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docweave import schemas
from docweave.session import new_work_dir
from docweave.sources.tables import tables


def write_records(df: DataFrame, path: str) -> str:
    """Write rows as one JSON object per line: keys named as the columns,
    dates as yyyy-MM-dd, nulls written as JSON null, text verbatim."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").json(path))
    return path


def scan_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-lines record files under ``schema``."""
    return (spark.read.schema(schema).option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
            .option("encoding", "UTF-8").json(path))


def profile_records_roundtrip(spark: SparkSession, source: str, work_dir: str | None = None) -> DataFrame:
    """Agreement profiles written as JSON records and read back under the
    declared schema; the result equals the table row for row."""
    path = f"{work_dir or new_work_dir(spark, 'profile-records')}/agreement_profiles.json"
    write_records(tables(spark, source).profiles, path)
    return scan_records(spark, path, schemas.AGREEMENT_PROFILES)


# The round trip returns the table exactly as stored.
PROFILE_RECORDS_ROUNDTRIP_SQL = "SELECT * FROM agreement_profiles"
