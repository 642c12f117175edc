"""Training-data operators: token counts, encoding, packing, filtering, formatting and deduplication."""
