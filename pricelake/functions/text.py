"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display-name fixes, applied in this order; matching ignores case and respects word ends.
# (pattern, replacement) pairs in Java regex syntax.
NAME_FIXES = [
    (r"_", " "),
    (r"(?U)\s+,", ","),
    (r"(?iU)(\d+)\s*gb\b", "$1 GB"),
    (r"(?iU)(\d+)\s*tb\b", "$1 TB"),
    (r"(?iU)\biphone\b", "iPhone"),
    (r"(?iU)\bplaystation\b", "PlayStation"),
    (r"(?iU)(\d)g\b", "$1G"),
    (r"(?U)\s{2,}", " "),
]


def clean_product_name(name: Column | str) -> Column:
    """Tidy a catalog name for display: 'Galaxy S24 , Negro, 8gb_256gb' becomes
    'Galaxy S24, Negro, 8 GB 256 GB'. A null name stays null."""
    out = F.col(name) if isinstance(name, str) else name
    for pattern, replacement in NAME_FIXES:
        out = F.regexp_replace(out, pattern, replacement)
    return F.btrim(out, F.lit(" "))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
