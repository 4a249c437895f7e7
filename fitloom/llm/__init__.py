"""Preparing text corpora for language-model training: identify, deduplicate, sanitise, score, tokenize and pack.

All operators handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result.
* Rows with the same id and text are duplicates of one document and get the same result. Rows with the same id but
  different text are distinct documents. Null ids sort last.
* Additional input columns may have any name. When an operator passes them through, its output columns overwrite
  input columns of the same name.
"""
