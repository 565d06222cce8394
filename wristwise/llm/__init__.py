"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases consistently:

- Null text is treated as an empty string, and texts are never truncated, regardless of length.
- Operators read only the columns they document, so other columns may have any name.
- An empty input produces an empty result with the usual schema.
- Operators that evaluate each text independently return one row per input row, even for null or duplicate ids.
  Operators that look up documents by id first apply ``documents.deduplicate_by_id``.
"""
