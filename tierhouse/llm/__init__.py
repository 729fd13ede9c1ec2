"""Operators that prepare web pages, documents and messages as training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- They read only the columns named by the caller, so other input columns never collide with internal ones.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, and an empty input produces an empty result.
- Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""
