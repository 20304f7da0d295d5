"""DataFrame-to-DataFrame operators.

A corpus is any DataFrame with a unique, non-null `pid` and an array column `tracks`. To process
documents, baskets or other kinds of sets, rename their ID and item columns to match.
"""
