"""Text corpus preprocessing for language model training.

Filtering: ``quality_rules``, ``quality_classifier``, ``language_id``, ``secret_scan``.
Similarity: ``jaccard_join``, ``neighbours``.
Tokens: ``token_counts``, ``sentence_pieces``, ``packing``.
Archives: ``warc``.

``queries`` applies each of them to a directory of Parquet tables. Operators read only their
documented columns, so extra input columns have no effect, regardless of their names.
"""
