"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame with an id and a text column (any other columns
are ignored or passed through, see each docstring) and returns a DataFrame.

* ``token_store``         - token ids in directly addressable binary blocks
* ``similarity_join``     - near-duplicate texts by MinHash banding, verified exactly
* ``compression_quality`` - quality score from compression with good and bad dictionaries
* ``toxicity``            - document and sentence toxicity by multiple-instance learning
* ``decontamination``     - benchmark passages found and cut out of training text
* ``byte_bpe``            - byte-level BPE encoding and decoding
* ``sharding``            - reproducible shuffle into shards with computable places
* ``substring_dedup``     - repeated byte strings removed through suffix arrays
* ``line_dedup``          - lines repeated across documents removed
* ``quality_rules``       - rule results as bit masks, policies and ablations over them
* ``sentence_pieces``     - SentencePiece encoding and decoding
* ``ranked_search``       - the best documents of every query text
* ``token_alignment``     - which tokens of two tokenizers cover the same text
* ``queries``             - the operators applied to a folder of tables
"""
