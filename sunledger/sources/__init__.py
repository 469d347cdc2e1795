"""Input schemas, table readers and publishing sinks."""

from .readers import (
    LookupValidationError,
    load_electricity_rates,
    load_emission_factors,
    read_meter_contracts,
    read_meters,
    scan_readings,
    table_location,
    validate_lookup,
)
from .sinks import complete_versions, is_folder, overwrite_partitions, publish_table, publish_view
from .versions import StoredTables

__all__ = [
    "LookupValidationError",
    "StoredTables",
    "complete_versions",
    "is_folder",
    "load_electricity_rates",
    "load_emission_factors",
    "overwrite_partitions",
    "publish_table",
    "publish_view",
    "read_meter_contracts",
    "read_meters",
    "scan_readings",
    "table_location",
    "validate_lookup",
]
