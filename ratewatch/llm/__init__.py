"""Preparing text corpora for language-model training: counting, encoding, cleaning, de-duplicating, packing."""
