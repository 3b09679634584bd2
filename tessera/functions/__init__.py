"""Column expressions shared by the operators."""

from tessera.functions.credits import TITLE_TYPES, parse_credit, type_ordinal
from tessera.functions.text import (EARTHQUAKE_KEYWORDS, contains_any,
                                    decimal_number, field_width, java_int,
                                    java_trim, letter_words, ngrams_of,
                                    space_tokens, strict_long, tab_fields,
                                    zero_padded)

__all__ = [
    "TITLE_TYPES", "parse_credit", "type_ordinal", "EARTHQUAKE_KEYWORDS",
    "contains_any", "decimal_number", "field_width", "java_int", "java_trim",
    "letter_words", "ngrams_of", "space_tokens", "strict_long", "tab_fields",
    "zero_padded",
]
