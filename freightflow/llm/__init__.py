"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
its docstring says otherwise, an operator handles edge cases as follows.

- Each input row produces one output row, so empty input produces empty output.
- Null text is treated as an empty string. Texts are never truncated.
- Documents are ordered by ``doc_id``, nulls last; ties are broken by a hash of the text.
- Rows with the same id and text are duplicates of one document and all get the same result.
- Other columns pass through, unless a result column of the same name overwrites them.
"""
