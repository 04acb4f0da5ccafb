"""Column expressions shared by the operators and jobs."""

from tallyho.functions.time import wall_clock_hour, utc_hour, utc_day, millis_crossed
from tallyho.functions.jsondoc import is_json, json_text, valid_json_or_fail
from tallyho.functions.text import hex_id, sentence

__all__ = [
    "wall_clock_hour", "utc_hour", "utc_day", "millis_crossed",
    "is_json", "json_text", "valid_json_or_fail",
    "hex_id", "sentence",
]
