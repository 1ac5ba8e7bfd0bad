"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

* Null text is treated as empty. Text is never truncated.
* Every input row gets its own result, even if its ``doc_id`` is null or duplicated.
* Extra columns never affect the result, regardless of their names. Reports omit them; functions
  that return documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
