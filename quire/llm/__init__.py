"""Training-data operators: deduplication, scoring, search, mixing and packing of text corpora."""
