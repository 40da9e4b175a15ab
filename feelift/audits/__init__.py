"""Data quality checks for the inputs to an experiment analysis."""
