"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

- Deduplication: ``line_dedup``, ``substring_dedup``, ``jaccard_join`` and ``embedding_dedup``.
- Content classification: ``toxicity`` and ``licences``.
- Similarity search: ``permutation_index``.
- Formatting, data mixing and tokenization: ``transcripts``, ``mixing`` and ``byte_bpe``.

``queries`` runs each operator on a directory of input tables. The remaining modules are shared helpers.
"""
