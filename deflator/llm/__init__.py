"""Operators for preparing text, web pages and embeddings as training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; :mod:`.jobs` applies
them to whole tables. Shared by several operators: :mod:`.words` (word and shingle hashes),
:mod:`.components` (connected components of a link table).
"""
