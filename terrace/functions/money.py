"""Order-line money arithmetic and currency conversion."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion rates to Indian rupees used by the retail fact, one per currency code.
INR_RATES = {
    "INR": 1.00,
    "AED": 24.18,
    "AUD": 57.55,
    "CAD": 62.93,
    "GBP": 117.98,
    "SGD": 68.18,
    "USD": 88.29,
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rate_lookup(currency, rates: dict = INR_RATES) -> Column:
    """Rate for ``upper(trim(currency))``; NULL for unknown or NULL currencies.

    The table is a literal map inside the expression, so conversion needs no
    join and stays inside whole-stage code generation.
    """
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in rates.items()))
    return F.try_element_at(mapping, F.upper(F.trim(_c(currency))))


def convert_currency(amount, currency, rates: dict = INR_RATES) -> Column:
    """ceil(amount x rate) as a whole number; NULL if either side is NULL."""
    return F.ceil(_c(amount) * rate_lookup(currency, rates))


def line_amounts(quantity, unit_price, discount_pct, tax_amount) -> dict[str, Column]:
    """gross = qty x price; discount = ceil(gross x (pct / 100.0)); net = gross - discount + tax.

    Double precision in exactly this order, so results are reproducible.
    """
    gross = _c(quantity).cast("double") * _c(unit_price)
    discount = F.ceil(gross * (_c(discount_pct) / F.lit(100.0)))
    net = gross - discount + _c(tax_amount)
    return {"gross_amount": gross, "discount_amount": discount, "net_amount": net}
