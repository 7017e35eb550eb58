"""Operators that prepare text for training language models. Nothing else in the library depends on them.

A *documents* table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- every row is a separate document, even if its id is null or the row is a duplicate;
- null text is treated as an empty string, and text is never truncated;
- a *word* is a sequence of characters other than ASCII whitespace;
- other columns are never read, and any with the same name as an output column is overwritten;
- empty input produces an empty result with the usual schema.
"""
