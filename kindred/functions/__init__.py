"""Column expressions for set similarity, MinHash signatures, LSH banding and strict JSON parsing."""
