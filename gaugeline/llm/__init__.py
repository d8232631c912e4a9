"""Operators that turn raw documents and conversations into training data for language models.

Document operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- A null text is treated as an empty string. A null ``doc_id`` is a valid id and sorts first.
- Texts are never truncated, regardless of length.
- Rows with the same id and text are duplicates of one document, and each receives that document's result.
  Rows with the same id but different texts are distinct documents, ordered by a text hash as the tiebreaker.
- Empty input produces an empty result with the usual schema.
- Other columns pass through. An input column with the same name as an output column is overwritten.
"""
