"""Streams of JSON files that nobody described: columns and types are learned as files arrive.

What has been learned is kept beside the stream's checkpoint.  A later file may bring new columns, also
inside nested ones, and may lack known ones; rows without a column read as null.  A column is learned
with its first value and keeps that type.  A value that does not fit it stops the stream before its
batch is written, so nothing is lost silently."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lakeforge.streaming.files import read_batches, read_files, run_batches, write_batch

LEARNED = StructType().add("columns", "string").add("batch_id", "long")
FILE = StructType().add("path", "string").add("modificationTime", "timestamp").add("length", "long").add("content", "binary")


def known_columns(spark: SparkSession, schemas: str) -> StructType:
    """The newest schema kept in the folder ``schemas``; no columns before the first batch."""
    newest = read_batches(spark, schemas, LEARNED).orderBy(F.desc("batch_id")).first()
    return StructType.fromJson(json.loads(newest["columns"])) if newest else StructType()


def grown(known: DataType, found: DataType) -> DataType:
    """``known`` with the fields that only ``found`` has, at any depth; types that are known stay."""
    if isinstance(known, ArrayType) and isinstance(found, ArrayType):
        return ArrayType(grown(known.elementType, found.elementType))
    if not isinstance(known, StructType) or not isinstance(found, StructType):
        return known
    fields, names = StructType(), set(known.names)
    for field in known.fields:
        fields.add(field.name, grown(field.dataType, found[field.name].dataType) if field.name in found.names else field.dataType)
    for field in found.fields:
        if field.name not in names:
            fields.add(field.name, field.dataType)
    return fields


def load_undeclared(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Load the JSON files of ``source`` that no earlier run loaded; all rows so far, with every column learned.

    The stream itself carries only file names, a bounded number at a time.  A batch that is
    repeated after a stop replaces its own earlier output."""
    schemas = f"{checkpoint.rstrip('/')}-columns"
    arrived = read_files(spark, source, FILE, "binaryFile", recursiveFileLookup="true")

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = [re.sub(r"([\\*?{}\[\]])", r"\\\1", r.path) for r in batch.select("path").collect()]
        if not paths:
            return
        known = known_columns(spark, schemas)
        columns = grown(known, spark.read.option("dropFieldIfAllNull", "true").json(paths).schema)
        if columns != known:
            write_batch(spark.createDataFrame([(columns.json(),)], "columns string"), schemas, batch_id)
        rows = spark.read.schema(columns).option("mode", "FAILFAST").json(paths)
        write_batch(rows.withColumn("source_file", F.col("_metadata.file_path")), table, batch_id)

    run_batches(arrived.select("path"), load, checkpoint)
    return read_batches(spark, table, known_columns(spark, schemas).add("source_file", "string"))
