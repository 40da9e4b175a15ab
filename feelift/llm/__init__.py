"""Text preprocessing for language model training: extraction, filtering, deduplication, packing and output.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library imports this package.
"""
