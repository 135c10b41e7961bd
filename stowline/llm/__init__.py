"""Prepare text corpora for language model training.

Operators take a DataFrame with the columns they document, usually ``doc_id`` and ``text``. Unless
stated otherwise, they all follow these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Other columns are never read and cannot collide with output columns. Filters pass them through.
* Empty input produces an empty result with the usual schema.
* Classifiers score every row by its text alone. The other operators identify rows by id, and
  drop rows with a null id.
* Rows that share an id are treated as duplicates. When only one is kept, the choice is arbitrary.
"""
