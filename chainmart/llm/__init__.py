"""Prepare text for training language models: filter, deduplicate, scrub, format and mix it.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns that they name, so other columns never
collide with their output. They return one row per input row, so empty input gives empty output and duplicate rows are
preserved. Null text is treated as empty, texts are never truncated on read, and words are delimited by ASCII
whitespace. Nothing else in the library depends on this package.
"""
