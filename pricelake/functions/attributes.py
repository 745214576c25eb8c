"""Catalog attributes: arrays of {id, value_name} elements turned into values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTE_ARRAY = "array<struct<id: string, name: string, value_name: string>>"

# Attribute ids that become columns of the product table, in column order.
MAIN_ATTRIBUTES = ["BRAND", "LINE", "MODEL", "COLOR", "INTERNAL_MEMORY", "RAM"]


def attribute_array(variant: Column | str, path: str = "$.attributes") -> Column:
    """The attribute list of a parsed JSON object, null when absent or malformed."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(v, path, ATTRIBUTE_ARRAY)


def first_attribute(attributes: Column, attribute_id: str) -> Column:
    """value_name of the first element whose id equals attribute_id exactly."""
    return F.get(F.filter(attributes, lambda a: a["id"] == F.lit(attribute_id)), 0)["value_name"]


def last_attribute(attributes: Column, attribute_id: str) -> Column:
    """value_name of the last element whose id equals attribute_id exactly."""
    matches = F.filter(attributes, lambda a: a["id"] == F.lit(attribute_id))
    return F.try_element_at(matches, F.lit(-1))["value_name"]
