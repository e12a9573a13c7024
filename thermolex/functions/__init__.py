"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
run inside whole-stage code generation with no Python in the row path."""

from thermolex.functions.fields import positional_fields
from thermolex.functions.formatting import capital_sentence, decimal_text, key_label, scrub_key, strip_quotes
from thermolex.functions.readings import (
    SENTINEL,
    is_header,
    parse_int,
    parse_number,
    reading_date,
)
from thermolex.functions.words import normalize_piece, split_pieces

__all__ = [
    "SENTINEL",
    "capital_sentence",
    "decimal_text",
    "is_header",
    "key_label",
    "normalize_piece",
    "parse_int",
    "positional_fields",
    "parse_number",
    "reading_date",
    "scrub_key",
    "split_pieces",
    "strip_quotes",
]
