"""Operators that prepare text, chats and embeddings as training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
named tables of a folder. Nothing else in the library imports this package.
"""
