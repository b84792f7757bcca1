"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own interface and, beside it, the job
that applies it to the ``documents`` or ``embeddings`` table of a folder:

- ``quality``: keep or reject documents with site-aware quality posteriors.
- ``syncmers``: text fingerprints from closed syncmers.
- ``topk``: exact inner-product search with ball trees.
- ``bpe``: byte-pair encoding and decoding of texts of any length.
- ``credentials``: credential search with a randomness test battery.
- ``line_dedup``: removal of lines that many documents repeat.
- ``sharding``: contiguous shards of equal byte size.
- ``simhash``: near-duplicate documents by SimHash distance.
- ``packing``: packing of token sequences into fixed windows.
- ``passages``: long passages that several documents share.
- ``prefix_trie``: the trie of the turns with which conversations begin.
- ``collocations``: phrases whose words attract each other, by language.
- ``language_model``: log probabilities of texts by an n-gram model of the corpus.
"""
