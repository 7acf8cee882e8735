"""Preparing text for language-model training: cleaning, deduplication, mixing and packing.

Each module holds one operator that takes a DataFrame of texts and returns a
DataFrame. ``queries`` applies them to the bundled tables.
"""
