"""Operators that turn web pages and raw text into a corpus for training language models.

Unless its docstring says otherwise, every operator follows these rules:

- It reads whole texts and returns one row per input row, so an empty table gives an empty result.
- Null text is treated as empty. IDs are only passed through, so they may be null or duplicated.
- Row-level operators keep the input columns and overwrite any that share an output column's name.
  Corpus-level operators return the ID and their output columns, and ignore other columns.
- Intermediate tables are written to the shared checkpoint directory, so they survive executor loss.
"""
