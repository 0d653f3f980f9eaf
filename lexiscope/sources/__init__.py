"""Readers for the input tables, always with explicit schemas."""

from lexiscope.sources.tables import SCHEMAS, read_table
from lexiscope.sources.csv import read_headed_csv, write_headed_csv

__all__ = ["SCHEMAS", "read_table", "read_headed_csv", "write_headed_csv"]
