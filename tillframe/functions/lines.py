"""Column expressions for classifying invoice lines and calculating their revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_return() -> Column:
    """Match lines whose invoice number starts with an uppercase C, regardless of the quantity's sign."""
    return F.expr("invoice IS NOT NULL AND startswith(invoice, 'C')")


def is_purchase() -> Column:
    """Match lines that are not returns, including those with a null invoice number."""
    return ~is_return()


def is_order() -> Column:
    """Match purchase lines that have an invoice number and can therefore be attributed to an order."""
    return F.expr("invoice IS NOT NULL AND NOT startswith(invoice, 'C')")


def line_revenue() -> Column:
    """Return the signed revenue of a line: quantity times price."""
    return F.expr("quantity * price")
