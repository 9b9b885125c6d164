"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame of documents with an integer ``doc_id`` and a
``text`` column. They select only the columns they need, so extra columns never cause name collisions.
Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
"""
