"""Column -> Column expressions used by the cleaning and typing jobs.

Every function here is a native Spark expression (no Python UDF), so it runs
inside whole-stage code generation.  Bad input yields NULL; the table job
that calls a function decides whether NULL means "reject the row".
"""

from starmart.functions.text import (
    fix_typos,
    normalize_identifier,
    normalize_phone,
    null_sentinels,
    null_tokens,
    strip_leading_zeros,
    trim_blanks,
    digits_without_leading_zeros,
)
from starmart.functions.numbers import (
    coerce_numeric,
    parse_decimal_double,
    parse_price,
    repair_integer,
    round_money,
    weight_to_kg,
    weight_to_kg_compat,
)
from starmart.functions.dates import (
    format_duration,
    format_duration_compat,
    parse_mixed_dates,
    sale_date,
    sale_instant,
    time_between,
    timestamp_from_parts,
    wall_clock_millis,
    whole_number,
)
from starmart.functions.validate import (
    canonical_uuid,
    is_email,
    is_uuid,
    is_phone,
    packed_key,
    unpacked_key,
    validate_email,
    validate_phone,
)
from starmart.functions.classify import (
    availability_flag,
    sales_channel,
    weight_class,
)

__all__ = [
    "availability_flag", "canonical_uuid", "coerce_numeric", "null_sentinels", "digits_without_leading_zeros",
    "fix_typos", "format_duration", "format_duration_compat", "is_email",
    "is_phone", "is_uuid", "normalize_identifier", "normalize_phone", "null_tokens", "packed_key",
    "parse_decimal_double", "parse_mixed_dates", "parse_price",
    "repair_integer", "round_money", "sale_date", "sale_instant",
    "sales_channel", "strip_leading_zeros", "time_between", "timestamp_from_parts", "wall_clock_millis", "trim_blanks", "unpacked_key", "validate_email",
    "validate_phone", "weight_class", "weight_to_kg", "weight_to_kg_compat",
    "whole_number",
]
