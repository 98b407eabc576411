"""Operators that prepare a text corpus for training language models.

Each module holds one operator; ``queries`` applies them to the tables
``documents``, ``labels`` and ``embeddings`` of a folder.
"""
