"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: near-duplicate detection, language
identification, token storage, quality scoring, tokenisation, URL filtering, source
mixing, token counting, nearest-neighbour search, exact search for the largest inner products,
quality rules, dataset manifests and repeated stretches. ``jobs`` applies them to a folder of
tables. Nothing outside this package imports it.
"""
