"""Declared schemas, table readers and writers."""

from hourglass.sources.tables import SCHEMAS, Tables, read_csv_table, read_table, scan_splits
from hourglass.sources.sinks import (
    read_tensor_dataset, write_csv, write_table, write_tensor_dataset, write_vocabulary,
)
