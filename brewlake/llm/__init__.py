"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only their documented columns, so other columns can have any name. Empty input produces an empty
result. Nothing else in the library depends on this package.
"""
