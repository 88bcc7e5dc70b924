"""Operators that clean, deduplicate, score and tokenize crawled text for LLM training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
every operator follows these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated. Only a single text has to fit in a worker's memory.
- Ids may be null or duplicated. Each input row produces one output row, so an empty input
  produces an empty output.
- Other columns are never read, but are overwritten if they share a name with an output column.
"""
