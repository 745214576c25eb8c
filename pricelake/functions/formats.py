"""Human-readable formats for exports: Argentine money and percentages, labels, links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "—"  # em dash for missing text

# Labels shown for listing conditions; other values are shown as they are.
CONDITION_LABELS = {"new": "Nuevo", "used": "Usado", "refurbished": "Reacondicionado"}

# Public listing page of the marketplace; a listing id MLA5550001234 links to .../MLA-5550001234.
LISTING_BASE_URL = "https://articulo.mercadolibre.com.ar"


def money_text(value: Column) -> Column:
    """Pesos without cents and with '.' thousands: 2345678.61 -> '$ 2.345.679',
    -3310.27 -> '-$ 3.310'. Halves round to even, as Python's formatting does."""
    whole = F.bround(F.abs(value), 0)
    digits = F.translate(F.format_number(whole, 0), ",", ".")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(F.concat(sign, F.lit("$ "), digits))


def percent_text(value: Column, signed: bool = True) -> Column:
    """One decimal with a decimal comma: -3.37 -> '-3,4 %'; zero at one decimal -> '0,0 %'."""
    rounded = F.bround(value.cast("decimal(20,4)"), 1)
    pattern = "%+.1f" if signed else "%.1f"
    text = F.translate(F.format_string(pattern, rounded.cast("double")), ".", ",")
    return (
        F.when(value.isNull(), F.lit(MISSING))
        .when(rounded == 0, F.lit("0,0 %"))
        .otherwise(F.concat(text, F.lit(" %")))
    )


def condition_label(condition: Column) -> Column:
    out = F.when(condition.isNull() | (condition == ""), F.lit(MISSING))
    for raw, label in CONDITION_LABELS.items():
        out = out.when(condition == raw, F.lit(label))
    return out.otherwise(condition)


def location_text(city: Column, state: Column) -> Column:
    """'city, state' leaving out missing parts; an em dash when both are missing."""
    parts = F.array_compact(
        F.array(F.when(city != "", city), F.when(state != "", state))
    )
    joined = F.array_join(parts, ", ")
    return F.when(joined == "", F.lit(MISSING)).otherwise(joined)


def listing_link(item_id: Column, base_url: str = LISTING_BASE_URL) -> Column:
    """Link to the listing page: a hyphen after the id's three-letter site prefix."""
    return F.when(
        item_id.isNotNull(),
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.substring(item_id, 1, 3), F.lit("-"),
                 F.substring(item_id, 4, 1 << 30)),
    )
