"""Operators that prepare text corpora, chats and embeddings for model training.

Each module holds one operator; ``queries`` applies them to the tables of a
data folder.  Nothing outside this package imports it.
"""
