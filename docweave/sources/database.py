"""Reading source tables from a relational database that is kept in a file.

SQLite needs no server, so every executor opens the file by itself, in a shared
folder and for reading only.  A table is read in ranges of its row numbers, each by
its own query, and only rows that meet the table's condition leave the database.
A large database may be a folder of files that each hold a part of every table; rows
with the same ``LocationID`` have to lie in the same file.
For databases behind a server see ``tables.read_jdbc_table``.
"""

from __future__ import annotations

import os
import sqlite3
from contextlib import closing
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from docweave import schemas
from docweave.sources.tables import SOURCE_TABLES, AgreementTables

FORMAT = "database_file"
ROWS_PER_RANGE = 250_000
BATCH_ROWS = 5_000
ARROW_TYPES = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(), T.DateType: pa.date32(),
               T.TimestampNTZType: pa.timestamp("us")}


def local_path(address: str) -> str:
    """The path of a file address; other stores can't be opened as a database."""
    parts = urlsplit(address)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"a database file must lie in a mounted folder, not at {address}")
    return unquote(parts.path) if parts.scheme else address


def connect(address: str) -> closing[sqlite3.Connection]:
    """A connection that can only read."""
    return closing(sqlite3.connect(f"file:{quote(local_path(address))}?mode=ro", uri=True))


def database_files(address: str) -> list[str]:
    """The files of a database: those in its folder, or the one it consists of."""
    path = local_path(address)
    return sorted(f.path for f in os.scandir(path) if f.name.endswith(".sqlite")) if os.path.isdir(path) else [path]


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowRange(InputPartition):
    def __init__(self, path: str, first: int, last: int):
        self.path, self.first, self.last = path, first, last


class TableReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema, self.path, self.table = schema, options["path"], options["table"]
        self.rows = int(options.get("rows", ROWS_PER_RANGE))
        self.condition = options.get("where", "true")

    def partitions(self) -> list[RowRange]:
        ranges = []
        for path in database_files(self.path):
            with connect(path) as db:
                # Each end by itself is looked up; both at once would read the whole table.
                first, last = (db.execute(f"SELECT {end}(rowid) FROM {quoted(self.table)}").fetchone()[0] for end in ("min", "max"))
            if first is not None:
                ranges += [RowRange(path, i, min(i + self.rows - 1, last)) for i in range(first, last + 1, self.rows)]
        return ranges or [RowRange(path, 0, -1)]

    def read(self, partition: RowRange):
        kinds = [ARROW_TYPES[type(f.dataType)] for f in self.schema]
        columns = ", ".join(quoted(name) for name in self.schema.names)
        with connect(partition.path) as db:
            found = db.execute(f"SELECT {columns} FROM {quoted(self.table)} WHERE ({self.condition}) AND rowid BETWEEN ? AND ?",
                               [partition.first, partition.last])
            while rows := found.fetchmany(BATCH_ROWS):
                arrays = [pa.array(values, pa.string()).cast(kind) if pa.types.is_temporal(kind) else pa.array(values, kind)
                          for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=self.schema.names)


class DatabaseFile(DataSource):
    """A table of a SQLite file.  Options: ``path``, ``table``, ``where`` (a condition in SQL) and
    ``rows`` (how many row numbers a task reads).  Dates and times are ISO 8601 text there."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def reader(self, schema: T.StructType) -> TableReader:
        return TableReader(schema, dict(self.options))


def read_database_table(spark: SparkSession, address: str, name: str, where: str | None = None, **options) -> DataFrame:
    """One source table of a database file under its declared schema; ``where`` is a condition in SQL."""
    spark.dataSource.register(DatabaseFile)
    reader = spark.read.format(FORMAT).schema(schemas.TABLES[name]).option("path", address).option("table", name)
    for key, value in {**options, **({"where": where} if where else {})}.items():
        reader = reader.option(key, value)
    return reader.load()


def profile_conditions(profile_ids: list[int]) -> dict[str, str]:
    """Which rows of each source table the documents of some profiles need."""
    mine = f"ProfileID IN ({', '.join(str(int(i)) for i in profile_ids) or 'NULL'})"
    conditions = {name: mine for name in SOURCE_TABLES if "ProfileID" in schemas.TABLES[name].names}
    # Sections print the authorizations at a profile's locations, whatever profile these name.
    conditions["location_products"] += f" OR LocationID IN (SELECT LocationID FROM profile_locations WHERE {mine})"
    return conditions


def load_database(spark: SparkSession, address: str, folder: str, profile_ids: list[int] | None = None) -> AgreementTables:
    """Copy the source tables of a database file to Parquet tables in ``folder``, from which all jobs run.

    With ``profile_ids`` only the rows that their documents need leave the database.
    """
    conditions = {} if profile_ids is None else profile_conditions(profile_ids)
    for name in SOURCE_TABLES:
        read_database_table(spark, address, name, conditions.get(name)).write.parquet(f"{folder}/{name}.parquet")
    return AgreementTables(spark, folder)
