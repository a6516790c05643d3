"""Table-level reads and writes: Parquet folders, catalog tables and write dispositions.

A warehouse-style sink has two choices: whether the target may be created (``create``) and what happens
to rows already there (``write``): ``empty`` fails on a non-empty target, ``append`` adds, ``truncate``
replaces. Writes never silently overwrite a table the caller did not ask to replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, name))


def _path_has_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> bool | None:
    """Whether a table folder holds rows: None when it does not exist, False when it has no data files.

    Read errors of a folder that does hold data files are raised, never taken for "empty".
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    data = [st for st in fs.listStatus(hpath) if not st.getPath().getName().startswith(("_", "."))]
    if not data:
        return False
    return bool(spark.read.format(fmt).load(path).limit(1).count())


def write_table(
    df: DataFrame,
    path: str | None = None,
    *,
    table: str | None = None,
    create: str = "if_needed",
    write: str = "empty",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to a path or catalog table under explicit create and write dispositions.

    ``create``: ``if_needed`` (default) or ``never`` (the target must already exist).
    ``write``: ``empty`` (default, fails when the target already holds rows), ``append`` or ``truncate``.
    """
    if (path is None) == (table is None):
        raise ValueError("give exactly one of path or table")
    if create not in ("if_needed", "never") or write not in ("empty", "append", "truncate"):
        raise ValueError(f"unknown disposition create={create!r} write={write!r}")
    spark = df.sparkSession
    if table is not None:
        exists = spark.catalog.tableExists(table)
        has_rows = exists and bool(spark.table(table).limit(1).count())
    else:
        state = _path_has_rows(spark, path, fmt)
        exists, has_rows = state is not None, bool(state)
    if not exists and create == "never":
        raise ValueError(f"target {table or path} does not exist and create='never'")
    if has_rows and write == "empty":
        raise ValueError(f"target {table or path} is not empty; choose write='append' or 'truncate'")
    mode = {"empty": "append", "append": "append", "truncate": "overwrite"}[write]
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table is not None:
        writer.saveAsTable(table)
    else:
        writer.save(path)


def copy_table(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    *,
    create: str = "if_needed",
    write: str = "empty",
) -> DataFrame:
    """Copy every row of ``source`` to ``target_path`` keeping column names, order, types and nullability.

    A column that takes no nulls is a required field of the files written. The DataFrame returned still calls
    it nullable, as Spark does with every column that it reads from files.
    """
    write_table(source, target_path, create=create, write=write)
    return spark.read.schema(source.schema).parquet(target_path)


def write_dynamic(
    df: DataFrame, destination: str, location: str, table_prefix: str = "", sort_keys: list[str] | None = None
) -> list[str]:
    """Write each row to the table named by its ``destination`` column, creating tables as needed.

    One pass writes all rows, range-partitioned on (destination, sort keys) so each table's folder gets
    few files; each destination folder is then registered as a catalog table ``table_prefix +
    destination``. Only the destination names (one per table) reach the driver. Returns the table names.
    """
    from tessera.operators.windows import write_partitioned_by

    spark = df.sparkSession
    write_partitioned_by(df, location, destination, sort_keys or [])
    names = [r[0] for r in spark.read.parquet(location).select(destination).distinct().collect()]
    tables = []
    for d in sorted(names):
        name = f"{table_prefix}{d}"
        spark.catalog.createTable(name, path=f"{location.rstrip('/')}/{destination}={d}", source="parquet")
        tables.append(name)
    return tables
