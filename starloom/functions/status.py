"""Mapping from the source system's order statuses to standard status classes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

ORDER_STATUSES = (
    "pending",
    "shipped",
    "delivered",
    "returned",
    "exception",
    "cancelled",
    "unknown",
)

# Status classes of order lines that have been dispatched.
DISPATCHED_STATUSES = ("shipped", "delivered", "returned", "exception")

# Lowercase source statuses that map to each class by exact match.
EXACT_STATUSES = {
    "delivered": ("shipped - delivered to buyer",),
    "returned": (
        "shipped - rejected by buyer",
        "shipped - returned to seller",
        "shipped - returning to seller",
    ),
    "exception": ("shipped - lost in transit", "shipped - damaged"),
    "cancelled": ("cancelled",),
}

# Classes matched by prefix when a status has no exact match.
PREFIX_STATUSES = ("pending", "shipped")


def status_class(lowered_status: Column) -> Column:
    """Map a lowercase status to its class, or to 'unknown' if it is null or unmatched."""
    exact_matches = [
        when(lowered_status.isin(*statuses), name)
        for name, statuses in EXACT_STATUSES.items()
    ]
    prefix_matches = [
        when(lowered_status.startswith(name), name) for name in PREFIX_STATUSES
    ]
    return coalesce(*exact_matches, *prefix_matches, lit("unknown"))
