"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has ``doc_id`` and ``text`` columns. Every row is treated as a document, even if its id is
null or duplicated. Other columns may have any name: operators either ignore them or pass them through, and an
added column overwrites any column of the same name. Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
