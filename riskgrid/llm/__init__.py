"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out, parameters as arguments); ``queries`` applies them to a folder of
tables. Texts are processed whole. A null text counts as an empty one unless an
operator says otherwise, and operators read only the columns they are told to,
so further columns of the input never clash with theirs.
"""
