"""Business rules of the catalog. Predicates are SQL expressions over the columns of the typed tables."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

# Product groups covered by the standard reports.
MAIN_GROUPS = ("Book", "Music", "DVD", "Video")

# Customer ID shared by all anonymous reviews. It is not a single person, so per-customer analyses exclude it.
GUEST_ACCOUNT = "A0GUEST000000"

# A smaller sales rank means more sales; -1 is the sentinel for an unranked product.
IS_RANKED = "salesrank <> -1"
HAS_DECLARED_RATING = "avg_rating IS NOT NULL AND NOT isnan(avg_rating)"

IS_NON_GUEST = f"customer_id <> '{GUEST_ACCOUNT}'"
HAS_VALID_RATING = "rating BETWEEN 1 AND 5"
HAS_VALID_VOTES = "helpful BETWEEN 0 AND votes"
IS_DATED_RATING = "review_date IS NOT NULL AND rating IS NOT NULL"

# Tie-breaker for product rankings: fall back to catalog order.
CATALOG_ORDER = ("product_id NULLS LAST", "asin")


def product_label(asin: Column | str, salesrank: Column | str) -> Column:
    """Format a label as ``ASIN: <asin>  salesrank: <rank>``, or return null if either input is null."""
    return concat(lit("ASIN: "), asin, lit("  salesrank: "), salesrank)
