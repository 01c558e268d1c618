"""Operators that turn a crawl into training data for language models.

``quality``          filter documents by text quality and site reputation
``simhash``          near-duplicate text detection
``embedding_dedup``  near-duplicate embedding detection
``substring_dedup``  repeated substring detection
``secret_scan``      find and redact credentials
``language_model``   perplexity under a class-based n-gram model
``piece_codec``      SentencePiece encoding and decoding
``packing``          pack tokenised documents into training sequences
``top_k``            exact inner-product search
``warc_export``, ``warc_archives``  write, normalise and read web archives
``jobs``             run these operators on a directory of tables

The rest of the library does not depend on this subpackage.
"""
