"""Writing marts and publishing views.

A mart is replaced in full by writing a new version folder and then pointing its catalog entry, a
view over one folder, at it. Spark's output committer makes the folder appear only once every task
has succeeded (retried tasks included), and the entry is replaced in one step together with its
columns, so a run that stops anywhere leaves the previous mart readable and readers never see a
half-written version. The entry also records what the version was built from. Old versions stay on
storage for rollback; expiring them is left to the storage's retention rules.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def catalog_name(*parts: str) -> str:
    """A catalog identifier from free text: letters, digits and ``_`` only."""
    return re.sub(r"[^0-9A-Za-z_]", "_", "_".join(p for p in parts if p))


# Where ad-hoc runs keep their tables; no tenant's database can have this name.
SCRATCH_DATABASE = "scratch_marts"


def tenant_database(tenant: str) -> str:
    """The database of a tenant's marts.

    Tenant names are lower-case letters, digits and ``-``, so that no two of them share a
    database; ``ValueError`` for any other name.
    """
    if not re.fullmatch(r"[a-z0-9]+(-[a-z0-9]+)*", tenant):
        raise ValueError(f"tenant name {tenant!r} must be lower-case letters and digits joined by '-'")
    return f"{tenant.replace('-', '_')}_ads"


def new_version() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, folder: str, version: str, partition_by=()) -> str:
    """Writes ``df`` as ``<folder>/v=<version>`` and returns that path."""
    path = f"{folder.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def point_table(spark: SparkSession, database: str, table: str, path: str, origin: str = "") -> str:
    """Makes ``database.table`` show the rows stored at ``path``, with their columns.

    ``origin`` says what they were built from; ``stored_from`` finds them by it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = path.replace("`", "``")
    properties = f"'folder' = {_quoted(path)}, 'origin' = {_quoted(origin)}"
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` TBLPROPERTIES ({properties}) AS SELECT * FROM parquet.`{folder}`")
    return f"{database}.{table}"


def stored_from(spark: SparkSession, database: str, table: str, origin: str) -> DataFrame | None:
    """The rows of ``database.table`` if they were built from ``origin``, else None."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table}`").collect()}
    return spark.read.parquet(found["folder"]) if found.get("origin") == origin else None


def replace_table(df: DataFrame, root: str, database: str, table: str, version: str | None = None) -> str:
    """Replaces ``database.table`` in full with ``df``; returns the qualified table name."""
    return replace_table_at(df, root, database, table, version)[0]


def replace_table_at(df: DataFrame, root: str, database: str, table: str,
                     version: str | None = None, origin: str = "") -> tuple[str, str]:
    """As ``replace_table``; returns the qualified name and the new version's folder."""
    folder = f"{root.rstrip('/')}/{database}/{table}"
    path = write_version(df, folder, version or new_version())
    return point_table(df.sparkSession, database, table, path, origin), path


def publish_views(frames: Mapping[str, DataFrame], namespace: str) -> list[str]:
    """Registers each frame as a session view named ``<namespace>__<name>``."""
    names = []
    for name, df in frames.items():
        view = catalog_name(namespace) + "__" + name
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
