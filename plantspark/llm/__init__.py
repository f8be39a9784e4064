"""Operators that prepare a text corpus for training language models.

They share these conventions:

- A corpus has the columns `doc_id` (an integer) and `text`. Null text is treated as empty.
- Unless its docstring says otherwise, an operator returns every input row once, with its result in
  added columns. Input columns with the same names are overwritten, and all others pass through.
- Texts are never truncated, and empty input produces empty output.
- Intermediate tables go to the shared folder in `spark.checkpoint.dir`, so they survive executor loss.
"""
