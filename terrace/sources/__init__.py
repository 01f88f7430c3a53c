"""Sources and sinks: landed files, layer tables, JDBC databases, file layouts."""

from terrace.sources.tables import (
    Lakehouse,
    read_csv_inferred,
    read_csv_typed,
    read_source,
    source_path,
)

__all__ = ["Lakehouse", "read_csv_inferred", "read_csv_typed", "read_source", "source_path"]
