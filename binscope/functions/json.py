"""JSON text members, parsed properly rather than split as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string_member(text: Column, member: str) -> Column:
    """The string member ``member`` of a top-level JSON object, escapes decoded.

    Null when the text is null, is not valid JSON, is not an object, or has
    no member of that name holding a string.
    """
    parsed = F.try_parse_json(text)
    path = f"$.{member}"
    raw = F.variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.variant_get(parsed, path, "string"))


def slug_root(slug: Column) -> Column:
    """The part of a slug before its first '/', or the whole slug without one."""
    return F.substring_index(slug, "/", 1)
