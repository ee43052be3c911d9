"""Star schemas in the Spark catalog: declare, create, drop, describe and load.

A star is declared once as a :class:`StarSpec` (tables, column types, primary
keys, references and partitioning).  The same loader runs every star: it checks
the keys of the prepared rows against the rules a database would enforce, and
appends a table only when none of its rows breaks a rule.

Limits: Parquet tables enforce no keys, so the checks run before the write.
Check-then-write is safe for one writer per table at a time, and an append is
committed by Spark's file committer (all files of a job appear together), not by
a transaction that spans several tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.constraints import Reference, check_keys

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: ordered (name, type) columns, a single-column primary
    key (the first column), foreign keys as ``{column: "table.column"}`` and
    optional partition columns.

    A ``bucketed`` table keeps its rows dealt by primary key, so an append can look up its own
    keys without shuffling all stored ones.  Use it for tables that grow by appends."""

    name: str
    columns: tuple[tuple[str, str], ...]
    references: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    bucketed: bool = False

    @property
    def primary_key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def schema(self, spark: SparkSession) -> StructType:
        return spark.createDataFrame([], self.ddl).schema

    def extended(self, *extra: tuple[str, str], partition_by: tuple[str, ...] = ()) -> "TableSpec":
        """The same table with columns appended at the end."""
        return TableSpec(
            self.name,
            self.columns + tuple(extra),
            dict(self.references),
            partition_by or self.partition_by,
            self.bucketed,
        )


@dataclass(frozen=True)
class StarSpec:
    """Dimensions (created and loaded first) and one fact table."""

    dimensions: tuple[TableSpec, ...]
    fact: TableSpec

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return self.dimensions + (self.fact,)

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)


def qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the catalog database if it is missing, optionally at a location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


def recreate_table(spark: SparkSession, db: str, spec: TableSpec) -> DataFrame:
    """Drop the table if present, then create it empty with the declared types.

    Earlier contents never survive.  A bucketed table gets as many buckets as the session has
    shuffle partitions.  Returns the new (empty) table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, spec.name)}")
    parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    if spec.bucketed:
        parts += f" CLUSTERED BY ({spec.primary_key}) INTO {spark.conf.get('spark.sql.shuffle.partitions')} BUCKETS"
    spark.sql(f"CREATE TABLE {qualified(db, spec.name)} ({spec.ddl}) USING parquet{parts}")
    return spark.table(qualified(db, spec.name)).select(*spec.column_names)


def drop_star(spark: SparkSession, db: str, star: StarSpec) -> DataFrame:
    """Drop the fact table, then the dimensions; missing tables are skipped.

    Returns the tables left in the database.
    """
    for t in (star.fact,) + tuple(reversed(star.dimensions)):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, t.name)}")
    return list_tables(spark, db)


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    """Names of the permanent tables in a database; temporary views are left out."""
    return (
        spark.sql(f"SHOW TABLES IN `{db}`")
        .where(~F.col("isTemporary"))
        .select(F.col("tableName").alias("table_name"))
    )


def create_star(spark: SparkSession, db: str, star: StarSpec) -> DataFrame:
    """Drop existing star tables, create all of them empty (dimensions first) and
    describe their columns."""
    drop_star(spark, db, star)
    for t in star.tables:
        recreate_table(spark, db, t)
    return describe_star(spark, db, star)


def describe_star(spark: SparkSession, db: str, star: StarSpec) -> DataFrame:
    """One row per declared column: table_name, column_name, data_type (as stored in
    the catalog), ordinal (declared position from 1), primary_key and references."""
    rows = []
    for t in star.tables:
        stored = {c.name: c.dataType for c in spark.catalog.listColumns(f"{db}.{t.name}")}
        for i, (name, declared) in enumerate(t.columns):
            rows.append(
                (
                    t.name,
                    name,
                    stored.get(name, declared),
                    i + 1,
                    name == t.primary_key,
                    t.references.get(name),
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, ordinal int, "
        "primary_key boolean, references string",
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    Casts are strict: text that does not fit a key or integer column fails the job
    rather than being stored as null (in ANSI mode).  Fractions round to the nearest
    integer, halves to even.  Lenient parsing belongs in the preparation
    step, before this.
    """
    fractional = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float", "decimal")}

    def fit(name: str, target: str) -> Column:
        whole = name in fractional and target in ("int", "bigint")
        return (F.rint(name) if whole else F.col(name)).cast(target).alias(name)

    return df.select(*[fit(c, t) for c, t in spec.columns])


def references_of(spark: SparkSession, db: str, spec: TableSpec) -> list[Reference]:
    """The table's foreign keys, resolved against the stored dimension tables, whose
    primary keys were checked when they were loaded."""
    refs = []
    for column, target in spec.references.items():
        table, key_column = target.split(".")
        refs.append(Reference(column, spark.table(qualified(db, table)), key_column, unique=True))
    return refs


def bucket_count(spark: SparkSession, db: str, spec: TableSpec) -> int | None:
    """How many buckets the stored table has; None if it is not bucketed."""
    if not spec.bucketed:
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, spec.name)}")
    found = described.where("col_name = 'Num Buckets'").first()
    return int(found["data_type"]) if found else None


def append_checked(spark: SparkSession, db: str, spec: TableSpec, df: DataFrame) -> int:
    """Append ``df`` to the table only if no row breaks a key rule.

    Rules: primary key non-null, unique and not already stored; each non-null
    reference present in its stored dimension.  Returns the number of offending
    rows (each counted once); when it is above zero nothing is written.  ``df``
    should be a materialised (staged) frame, so that the rows checked are the rows
    written.
    """
    return checked_append(spark, db, spec, df)[1]


def checked_append(
    spark: SparkSession, db: str, spec: TableSpec, df: DataFrame
) -> tuple[int, int]:
    """As :func:`append_checked`, returning (rows offered, violations)."""
    target = qualified(db, spec.name)
    conformed = conform(df, spec)
    buckets = bucket_count(spark, db, spec)
    rows, violations = check_keys(
        conformed,
        spec.primary_key,
        references_of(spark, db, spec),
        stored=spark.table(target),
        buckets=buckets,
    )
    if violations == 0:
        if buckets:
            conformed = conformed.repartition(buckets, spec.primary_key)  # one file per bucket
        stored_order = spark.table(target).columns
        conformed.select(*stored_order).write.insertInto(target)
    else:
        log.warning("%s: %d rows break key rules; nothing written", target, violations)
    return rows, violations


LOAD_REPORT_SCHEMA = (
    "table_name string, expected_rows bigint, violations bigint, actual_rows bigint, status string"
)


def load_star(
    spark: SparkSession, db: str, star: StarSpec, prepared: Mapping[str, DataFrame]
) -> DataFrame:
    """Load prepared tables into an existing star, dimensions before the fact.

    A table with any violation stores nothing and the load goes on.  Returns one
    row per table: expected_rows (prepared rows), violations, actual_rows (stored
    afterwards) and status, 'PASS' when actual equals expected, else 'FAIL'.  A
    FAIL is logged as a warning and does not stop the job.
    """
    rows = []
    for t in star.tables:
        expected, violations = checked_append(spark, db, t, prepared[t.name])
        actual = spark.table(qualified(db, t.name)).count()
        status = "PASS" if actual == expected else "FAIL"
        if status == "FAIL":
            log.warning("%s.%s: expected %d rows, found %d", db, t.name, expected, actual)
        rows.append((t.name, expected, violations, actual, status))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a frame as Parquet and read it back.

    The loaders check and then write the same rows; staging them in the shared
    work folder makes both steps read identical files and cuts the lineage, so a
    lost executor does not re-run the preparation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
