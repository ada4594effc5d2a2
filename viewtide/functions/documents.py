"""JSON document checks shared by the raw-store jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parses_as_json(body: Column) -> Column:
    """True when the text is one well-formed JSON value and nothing more; false for null text.

    White space may stand around the value, and a member name may repeat.
    The text is read as one of two elements of an array, at either place: text
    after the value, or a bracket that closes the array early, changes one of
    the two lengths.
    """
    first = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    second = F.json_array_length(F.concat(F.lit("[0,"), body, F.lit("]"))) == 2
    return F.coalesce(first & second, F.lit(False))


def parses_as_object(body: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing more."""
    return F.coalesce(body.rlike(r"^\s*\{"), F.lit(False)) & parses_as_json(body)


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object."""
    return F.json_object_keys(text).isNotNull()


def has_member(obj_text: Column, name: str) -> Column:
    """True when the JSON object text holds the member, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(obj_text), F.lit(name)), F.lit(False))
