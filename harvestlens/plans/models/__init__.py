"""Jobs that fit, test and rank the income classifiers."""
