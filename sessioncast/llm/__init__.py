"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface; :mod:`sessioncast.llm.jobs` applies
them to the tables ``documents``, ``pages`` and ``embeddings``.
"""
