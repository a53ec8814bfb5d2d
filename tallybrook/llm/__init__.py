"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. They read only the columns they
specify, so other columns can have any name. ``doc_id`` may be null or duplicated; each operator
documents how it handles those cases.

A *word* is a run of characters other than ASCII whitespace. Texts are never split across batches:
a task processes about one megabyte of text at a time, or a single text if it is larger.
"""
