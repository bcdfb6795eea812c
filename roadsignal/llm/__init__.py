"""Clean, deduplicate, scan, tokenize and pack a text corpus for language-model training.

Operators take a DataFrame with a long ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, each input row produces its own result (including duplicate rows and rows
with a null id), other columns are ignored, and empty input produces an empty result.
"""
