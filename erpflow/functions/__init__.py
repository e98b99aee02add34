"""Column expressions used across the jobs (all JVM-side built-ins)."""

from erpflow.functions.scalars import (
    concat_nullable,
    decode_xml_entities,
    format_decimal,
    instant_text_to_utc,
    local_date_of,
    parse_locale_number,
    round_half_up,
    split_list_to_rows,
    truncate_bytes,
    upper_trim,
)

__all__ = ["concat_nullable", "decode_xml_entities", "format_decimal", "instant_text_to_utc", "local_date_of",
           "round_half_up", "split_list_to_rows", "truncate_bytes", "upper_trim"]
