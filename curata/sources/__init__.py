"""Sources and sinks: Parquet tables, the landing folder, CSV files and lines, JDBC."""

from curata.sources.csv import (
    MASTER_EXPORT_FIELDS,
    header_fields,
    infer_field_types,
    light_names,
    parse_lines,
    scan_csv,
)
from curata.sources.exports import FORM_TYPES, read_exports
from curata.sources.jdbc import publish, publish_tables, read_jdbc, write_jdbc
from curata.sources.landing import (
    REQUIRED_FORMS,
    MissingSourceError,
    found_paths,
    list_landing,
    locate_sources,
    require_sources,
    source_manifest,
)
from curata.sources.tables import materialize, output_root, read_parquet, read_table, read_tables, write_parquet

__all__ = [
    "FORM_TYPES",
    "MASTER_EXPORT_FIELDS",
    "REQUIRED_FORMS",
    "MissingSourceError",
    "found_paths",
    "header_fields",
    "infer_field_types",
    "light_names",
    "list_landing",
    "materialize",
    "output_root",
    "parse_lines",
    "publish",
    "publish_tables",
    "read_exports",
    "read_jdbc",
    "read_parquet",
    "read_table",
    "read_tables",
    "require_sources",
    "scan_csv",
    "source_manifest",
    "write_jdbc",
    "write_parquet",
]
