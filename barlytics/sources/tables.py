"""Loading the library's input tables from a folder of Parquet files.

A folder holds ``price_bars``, ``sector_map``, ``snapshot_files`` and
``bar_files`` as ``<name>.parquet``.  Only the columns an operator uses are read:
the DataFrames are lazy, so Catalyst prunes the scan to the projected columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.schemas import BAR_COLUMNS, SECTOR_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars, one row per feed line: ticker, date, open, close, high, low, volume, month."""
    return read_table(spark, folder, "price_bars").select(*BAR_COLUMNS)


def sector_map(spark: SparkSession, folder: str) -> DataFrame:
    """Company, sector and symbol sheet."""
    return read_table(spark, folder, "sector_map").select("company", "sector", "symbol")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of raw YAML snapshot files: path, modified, length, content."""
    return read_table(spark, folder, "snapshot_files").select("path", "modified", "length", "content")


def bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw per-ticker CSV files as text: path, content."""
    return read_table(spark, folder, "bar_files").select("path", "content")


def read_sectors(spark: SparkSession, path: str) -> DataFrame:
    """The company / sector / symbol sheet from a CSV file with a header row.

    Columns are taken by position (the sheet's header is ``COMPANY,sector,Symbol``)
    and named company, sector, symbol.
    """
    return spark.read.schema(SECTOR_SCHEMA).option("header", True).csv(path)
