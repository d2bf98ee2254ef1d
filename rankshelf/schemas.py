"""Schemas and keys of the tables that the library reads and writes."""

SCHEMAS = {
    "products": (
        "asin string, product_id bigint, has_details boolean, title string, product_group string, "
        "salesrank bigint, reviews_total bigint, reviews_downloaded bigint, avg_rating double"
    ),
    "reviews": (
        "asin string, review_seq bigint, review_date date, customer_id string, "
        "rating bigint, votes bigint, helpful bigint"
    ),
    "similar_edges": "asin string, similar_pos bigint, similar_asin string",
    "categories": "asin string, path_pos bigint, depth bigint, category_name string, category_id bigint",
    "dump_lines": "file_id bigint, line_no bigint, line_text string",
    "record_feed": "fetch_id bigint, fetched_at timestamp_ntz, received_at timestamp_ntz, record_text string",
    "review_feed": (
        "event_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, asin string, customer_id string, "
        "rating bigint, votes bigint, helpful bigint"
    ),
    "product_requests": "request_id bigint, asin string",
}

# The four tables that make up a stored catalog, each with its unique key.
CATALOG_KEYS = {
    "products": ("asin",),
    "reviews": ("asin", "review_seq"),
    "similar_edges": ("asin", "similar_pos"),
    "categories": ("asin", "path_pos", "depth"),
}


def get_column_names(table_name: str) -> list[str]:
    """Return the table's column names in schema order."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]
