"""Text corpus preprocessing for language model training.

Every operator reads a table of documents with an integer ``doc_id`` column and a ``text`` column.

``toxicity``, ``quality``  classifiers trained on positive and unlabelled examples
``exact_dedup``            exact duplicate grouping
``jaccard_join``           near-duplicate grouping by word shingle similarity
``substring_dedup``        duplicate passage detection
``decontamination``        detection of benchmark test items leaked into the corpus
``backoff_scoring``        leave-one-out n-gram scoring of each text
``token_counts``           text lengths in subword tokens
``pseudonyms``             format-preserving pseudonymization of personal numbers, addresses and dates
``packing``                packing into fixed-length token sequences

All operators follow these rules, and each documents any additional ones:

- Null text is treated as empty. Input texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Columns other than ``doc_id`` and ``text`` are never read, regardless of their names. Reporting
  functions omit them, and the ``drop_...`` filters pass them through unchanged.
- IDs should be unique and non-null. Rows with duplicate or null IDs still count as one document each.
"""
