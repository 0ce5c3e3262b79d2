"""Language identification by cross-parsing."""
