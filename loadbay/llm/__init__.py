"""Operators that turn a raw corpus into training data for language models.

All operators take documents with `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. When the smallest id is selected, nulls sort last.
- Empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name. Other extra columns do not affect the result.
"""
