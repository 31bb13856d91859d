"""Train/test split of activities for model evaluation."""

# Hold out every fifth id, so the split stays stable as the table grows.
HOLDOUT_EXPR = "id % 5 = 0 AS held_out"
