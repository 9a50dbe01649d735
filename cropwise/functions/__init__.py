"""Column expressions shared by the operators."""

from cropwise.functions.text import (
    integer_text,
    parse_bigint,
    parse_int,
    quote_tsv_field,
    trim_control,
    trim_spaces,
    trim_whitespace,
)
from cropwise.functions.ordering import asc_last, desc_last, rank_order, typed_rank_order

__all__ = [
    "asc_last",
    "desc_last",
    "integer_text",
    "parse_bigint",
    "parse_int",
    "quote_tsv_field",
    "rank_order",
    "trim_control",
    "trim_spaces",
    "trim_whitespace",
    "typed_rank_order",
]
