"""Stored tables: one Parquet dataset per table, named ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _on_file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_files(spark: SparkSession, folder: str) -> bool:
    """Does ``folder`` hold finished data files?"""
    fs, p = _on_file_system(spark, f"{folder}/part-*")
    return bool(fs.globStatus(p))


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already."""
    fs, p = _on_file_system(spark, path)
    return bool(fs.createNewFile(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Is ``path`` a folder, on whatever file system it names?"""
    fs, p = _on_file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
