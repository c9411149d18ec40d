"""Column expressions used by the jobs: lenient casts, text, dates and JSON."""

from tessera.functions.casts import digits_to_number, integer_part, lenient_number
from tessera.functions.dates import date_spine, midnight_utc, time_parts, weekday_name, weekday_number
from tessera.functions.messages import decode_json, encode_json, json_text_map, project_once, random_int
from tessera.functions.text import (
    capitalize_first,
    cleaned_words,
    contains_all,
    initial,
    letters_only,
    space_pieces,
    whitespace_tokens,
)

__all__ = [
    "capitalize_first",
    "cleaned_words",
    "contains_all",
    "date_spine",
    "decode_json",
    "digits_to_number",
    "encode_json",
    "initial",
    "integer_part",
    "json_text_map",
    "lenient_number",
    "letters_only",
    "midnight_utc",
    "project_once",
    "random_int",
    "space_pieces",
    "time_parts",
    "weekday_name",
    "weekday_number",
    "whitespace_tokens",
]
