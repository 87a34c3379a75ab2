"""Preparation of text corpora for language-model training.

Quality and toxicity filters, duplicate removal, text extraction, tokenisation,
sequence packing and vector search, each as a function over DataFrames.
``queries`` applies them to the tables ``documents``, ``labels``, ``embeddings``
and ``pages`` of a folder.
"""
