"""Training-data operators: filters, deduplication, extraction, formatting and mixing of text corpora.

Each module holds one operator that takes DataFrames and returns DataFrames.
``jobs`` runs them over a table folder.
"""
