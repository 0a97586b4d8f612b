"""Operators that turn a crawl into training data for language models.

Near and partial duplicates, language, toxicity, likelihood, main text, host
reputation, benchmark leaks, vector search and packing: each module holds one
operator on DataFrames; `queries` applies them to the standard tables.
"""
