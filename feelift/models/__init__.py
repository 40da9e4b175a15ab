"""Models fitted to experiment data, for imputing missing values and planning the next experiment."""
