"""DataFrame transformations that make up the analysis pipeline."""
