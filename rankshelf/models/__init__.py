"""Models trained and applied with joins and aggregations, so no model has to fit in a single machine's memory."""
