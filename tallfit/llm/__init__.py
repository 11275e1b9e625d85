"""Preparing text and embeddings for training language models.

Operators find personal data, secrets, licence notices, benchmark passages, repeated passages and
near copies, recognise languages, score quality and encode text. Each takes DataFrames of any
size; ``queries`` applies them to the tables of a data folder.
"""
