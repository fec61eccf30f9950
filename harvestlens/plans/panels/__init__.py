"""Jobs on the long-format tables: features, income classes, the training table and its analyses."""
