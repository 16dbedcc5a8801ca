"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: URL filtering, quality rules, toxicity,
token files, web archives, exact vector search, tokenizing with chunk reuse, sequence
packing, near-duplicate detection, chat formatting, a manifest with proofs, collocations
and token counts. ``jobs`` applies them to the landed tables. Nothing else in the library imports this package.
"""
