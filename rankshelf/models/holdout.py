"""Train/test split definitions used to evaluate the models on held-out data."""

import datetime

# Review models train on reviews before this date and predict reviews on or after it.
CUTOFF_DATE = datetime.date(2024, 1, 1)

# Product models predict for all products, but every fifth product is held out of training.
IS_HELD_OUT = "coalesce(product_id % 5 = 0, false)"
