"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

``secret_scan``         detection of credentials and high-entropy tokens
``url_filter``          URL allowlists and blocklists
``line_dedup``          removal of boilerplate lines shared by many sites
``quality``             an interpretable quality classifier
``simhash``             near-duplicate document clustering
``mixing``              upsampling and downsampling of sources to target weights
``sharding``            a uniform shuffle into shards of exact size
``bpe``                 byte-level BPE encoding and decoding
``approximate_search``  approximate nearest neighbours by cosine similarity, using graph indexes
``exact_search``        exact top-k by inner product, using quantized vectors
``queries``             reports that apply these modules to a directory of corpus tables
"""
