"""Preparing text for language-model training, one module per operator.

- ``repeated_text``      bytes covered by long strings that occur earlier
- ``simhash``            near-duplicate documents by fingerprint distance
- ``projection_forest``  approximate nearest neighbours
- ``mixing``             sources mixed to target weights
- ``importance``         quality selection by importance resampling
- ``license_rules``      licence mentions found by ordered rules
- ``chat``               conversations rebuilt from events and rendered
- ``box_trees``          exact search for the highest inner products
- ``token_lengths``      exact histogram of encoded lengths
- ``pieces``             SentencePiece encoding and decoding
- ``byte_pairs``         byte-level BPE encoding and decoding
- ``whitening``          vectors whitened along their main components
- ``phrases``            words that stand together more often than chance

``queries`` applies each of them to a folder of tables. Nothing outside this
package imports it.
"""
