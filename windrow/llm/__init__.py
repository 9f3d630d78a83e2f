"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame:

- ``mixing``         repeat documents so that sources meet target shares
- ``token_files``    tokenise documents into compressed, checkpointed binary files
- ``toxicity``       convolutional text classifier
- ``quality_rules``  rule and distribution checks of document text
- ``shingle_join``   documents with nearly equal shingle sets, joined by parity sketches
- ``packing``        pack token runs into fixed-length training sequences
- ``line_dedup``     lines that repeat, exactly or within a few edits
- ``vector_search``  nearest neighbours through a forest of hash prefixes
- ``language_id``    language by code length under byte-context trees
- ``web_archive``    WARC records in seekable Zstandard bundles
- ``fill_in_middle`` texts rearranged so that a model learns to fill in their middle
- ``source_divergence``  how far the wording of the sources differs
- ``near_vectors``   nearly equal embeddings, one of each group kept
"""
