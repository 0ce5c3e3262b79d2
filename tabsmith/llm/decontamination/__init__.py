"""Detection of benchmark contamination in training documents, including edited or paraphrased items."""
