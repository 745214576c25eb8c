"""pricelake: marketplace price history as Spark DataFrame jobs.

Raw catalog and offer responses land in an append-only bronze log. From there the
library types and deduplicates listings, derives a type-2 history of every offer,
builds a star schema (product and seller dimensions, listing, product and price-change
facts, a weekly movers mart), answers the analytical questions asked of it, checks
data quality and selects which products to track next.

Every operator takes and returns DataFrames; nothing passes through the Python driver
except scalars such as a cutoff date.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
