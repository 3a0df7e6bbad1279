"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty, and long text is never truncated.
* Reports have one row per input row. Duplicate rows get the same result.
* Rows with the same id but different text are distinct documents. A null id is reported as null
  and sorts last.
* Empty input produces an empty result with the usual schema.
* Reports ignore extra columns, regardless of name, and filters pass them through unchanged.
"""
