"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

* Each input row produces one output row, so duplicates are preserved and empty input gives empty output.
* Null text is treated as an empty string. Text is never truncated.
* An output column replaces an input column of the same name. All other input columns are unchanged.

Nothing else in the library imports this subpackage.
"""
