"""Sources and sinks: readings, raw nanosecond deliveries and the fault register."""

from faultline.sources.readings import (
    ingest_raw_readings,
    nanos_to_timestamp,
    normalize_nanos,
    prepare_readings,
    read_raw_readings,
    scan_readings,
)
from faultline.sources.register import (
    bind_by_position,
    coerce_fault_columns,
    drop_incomplete_faults,
    load_fault_register,
    load_fault_types,
    read_fault_register,
    read_table,
)

__all__ = [
    "bind_by_position",
    "coerce_fault_columns",
    "drop_incomplete_faults",
    "ingest_raw_readings",
    "load_fault_register",
    "load_fault_types",
    "nanos_to_timestamp",
    "normalize_nanos",
    "prepare_readings",
    "read_fault_register",
    "read_raw_readings",
    "read_table",
    "scan_readings",
]
