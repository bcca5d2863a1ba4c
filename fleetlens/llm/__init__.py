"""Training-data preparation: cleaning, deduplicating, mixing, encoding and sharding text corpora."""
