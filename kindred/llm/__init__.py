"""Operators that prepare text for training language models.

They score, filter, deduplicate, decontaminate, tokenize and pack documents. A document table has
`doc_id` and `text` columns. `kindred.llm.queries` runs each operator over a directory of Parquet tables.
Nothing else in Kindred depends on this package.
"""
