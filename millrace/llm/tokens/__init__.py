"""Text tokenization and packing of token sequences into training batches."""
