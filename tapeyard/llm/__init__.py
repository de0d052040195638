"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column, and follows these rules:

* Null text is treated as empty. Operators that return text preserve the null.
* Texts are loaded in full. A task needs memory for a few megabytes of text, or for one document if that is larger.
* Empty input produces an empty result with the usual schema.
* Other columns are ignored, regardless of their names. Operators that filter or rewrite documents pass them through.
* Results are independent of partitioning and row order.

Each operator documents how it handles null ids, duplicate rows and ties.
"""
