"""Collections of nested documents with an id, on versioned Parquet folders.

A write replaces the documents whose ids it brings and keeps all others. The new version becomes current only when
it is complete, so readers never see half a write, and the same write again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import pointers


def read_documents(spark: SparkSession, collection: str, where: Column | str | None = None) -> DataFrame | None:
    """Documents of a collection that satisfy a condition, also on nested fields (None before the first write)."""
    version = pointers.current(spark, collection)
    if version is None:
        return None
    documents = spark.read.parquet(f"{collection.rstrip('/')}/{version}")
    return documents if where is None else documents.where(where)


def write_documents(documents: DataFrame, collection: str, id_col: str) -> None:
    """Store documents under their ids. A null id fails the write; of rows with one id, one is stored."""
    missing = F.raise_error(F.lit(f"a document has no {id_col}")).cast(documents.schema[id_col].dataType)
    new = documents.withColumn(id_col, F.when(F.col(id_col).isNull(), missing).otherwise(F.col(id_col))).dropDuplicates([id_col])
    old = read_documents(documents.sparkSession, collection)
    if old is not None:
        new = old.join(documents.select(id_col), id_col, "left_anti").unionByName(new, allowMissingColumns=True)
    version = uuid.uuid4().hex
    new.write.mode("errorifexists").parquet(f"{collection.rstrip('/')}/{version}")
    pointers.publish(documents.sparkSession, collection, version)
