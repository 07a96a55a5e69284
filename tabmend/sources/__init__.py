"""Readers and writers: named Parquet tables and CSV files or folders."""

from tabmend.sources.csv import read_csv, refuse_overlap, write_csv
from tabmend.sources.tables import SCHEMAS, TABLES, read_table, table_path

__all__ = ["SCHEMAS", "TABLES", "read_csv", "read_table", "refuse_overlap", "table_path", "write_csv"]
