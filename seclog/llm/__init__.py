"""Prepare text corpora for training language models: extract, filter, deduplicate, score and mix.

The operators share these conventions:

- They return one row per input row, so duplicate rows are preserved and get identical results.
- The output contains the input columns listed in ``keep``, followed by the result columns. Other
  input columns are ignored regardless of name. On a name collision, the result column is used.
- Null text is treated as an empty string. Text is never truncated.
- Unless an operator documents otherwise, words are delimited by ASCII whitespace.
"""
