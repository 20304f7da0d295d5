"""Models trained on the corpus, the catalog and curator labels. Each model is saved as a table."""
