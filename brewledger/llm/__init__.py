"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Operators read only their documented columns and ignore the rest.
"""
