"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, null text is treated as an empty string, every input row gets a result
(including duplicates and rows with a null ID), and extra columns are ignored regardless of name.

The rest of the library does not depend on this package.
"""
