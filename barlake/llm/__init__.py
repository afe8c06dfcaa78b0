"""Training-data preparation: extraction, deduplication, mixing, tokens and packing.

Every operator takes and returns DataFrames. ``jobs`` applies each of them to a
folder of tables.
"""
