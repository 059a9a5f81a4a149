"""Column expressions used by the models; all are native Spark expressions."""

from faresight.functions.expressions import (
    audit_timestamp,
    calendar_date,
    coalesce_columns,
    duration_minutes,
    duration_seconds,
    fill_default,
    month_start,
    ntz_literal,
    null_safe_key,
    safe_int,
    strict_cast,
    surrogate_key,
    vendor_name,
)
