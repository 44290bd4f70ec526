"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents, web pages or
conversations, and a query that applies it to a whole folder of tables:

* ``quality``     - line-first cleaning and document rejection
* ``near_copies`` - near-duplicate documents by b-bit MinHash
* ``repeats``     - removal of passages that other documents hold already
* ``mixing``      - sampling sources to target weights
* ``packing``     - fixed-length training sequences
* ``sharding``    - balanced shards that keep linked documents together
* ``chat``        - one chat template for records of many layouts
* ``urls``        - allow and block rules with a learned fallback
* ``sketches``    - document fingerprints that follow edit distance
* ``passages``    - long repeated passages by sparse suffix sorting
* ``divergence``  - how far each source's wording departs from the others'
* ``infill``      - fill-in-the-middle training text
* ``toxicity``    - toxic text by two language models
"""
