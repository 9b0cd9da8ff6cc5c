"""Training corpus preparation: filtering, deduplication, sanitisation and tokenisation.

All text operators follow these conventions:

- They read the ``doc_id`` and ``text`` columns. Other columns are ignored, regardless of name.
- Null text is treated as empty, and text is never truncated.
- They return one row per input row, including rows with null ids and duplicate rows. Empty input
  gives empty output.
- Intermediate tables are written under ``spark.checkpoint.dir`` to tolerate executor loss.

Nothing else in the library imports this package.
"""
