"""Text corpus preprocessing for language model training.

=================== ====================================================================================================
Module              Operator
=================== ====================================================================================================
``archives``        Write and read WARC files; ``capture_index`` merges their captures into one sorted index
``main_text``       Extract the main text of each web page using per-host wrapper induction
``language``        Identify languages from text, markup, URL and host
``quality_rules``   Filter by word counts and by a calibrated n-gram regression
``quality_scores``  Score quality with an additive model of lookup tables
``simhash``         Cluster near-duplicate documents
``substrings``      Deduplicate repeated substrings, keeping the first occurrence
``decontamination`` Find documents that overlap a benchmark
``tokenization``    Encode and decode with a SentencePiece vocabulary
``sharding``        Split rows into shards, minimising the shard capacity
=================== ====================================================================================================

Documents are DataFrames with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``. A *word* is a
sequence of characters other than ASCII whitespace. The rest of the library does not depend on this subpackage.
"""
