"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``linecraft.llm.jobs`` binds them to a folder of tables.  The input tables are

* documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* embeddings: ``vec_id``, ``embedding``
* pages: ``page_id``, ``url``, ``html``

Operators read only the columns they need, so further columns never clash
with theirs.
"""
