"""Column-level building blocks: money arithmetic, names, attributes, JSON and formats."""

from pricelake.functions.money import pct, second_smallest, sorted_median, sorted_quantile
from pricelake.functions.text import clean_product_name, strip_whitespace
from pricelake.functions.attributes import first_attribute, last_attribute
from pricelake.functions.keys import joined_key, latest_per_key
from pricelake.functions.ranking import exact_median, global_rank

__all__ = [
    "pct",
    "sorted_median",
    "sorted_quantile",
    "second_smallest",
    "global_rank",
    "exact_median",
    "clean_product_name",
    "strip_whitespace",
    "first_attribute",
    "last_attribute",
    "joined_key",
    "latest_per_key",
]
