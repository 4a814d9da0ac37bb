"""Preparing text for language-model training.

Operators over documents, web pages and embeddings: main-text extraction,
sequence packing, repeated-passage removal, benchmark decontamination,
language identification, near-duplicate detection, web archives, toxicity
scoring and URL filtering.  ``jobs`` applies each one to a folder of tables.
"""
