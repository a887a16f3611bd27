"""Operators for preparing language-model training data from document tables.

One module per job: quality rules, source mixing, byte-level BPE, pseudonyms, credential
scans, licence scans, embedding and text de-duplication, token counts and page extraction.
Shared helpers: ``batches`` (Arrow slices), ``words`` (vectorised word hashing) and
``components`` (connected components of a link table).
"""
