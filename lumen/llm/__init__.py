"""Preparation of text corpora for training language models.

Each module holds one operator: a function from a DataFrame to a DataFrame that
takes the names of the columns it reads. Extra columns of the input never
matter, whatever their names: an operator either selects only what it needs or
returns the input's own columns unchanged. ``queries`` applies the operators to
the stored tables.
"""
