"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- texts are never truncated, regardless of length;
- duplicate rows produce identical results, and empty input produces empty output;
- output columns overwrite input columns of the same name, and unrelated columns don't affect the result.

The rest of the library doesn't depend on this package.
"""
