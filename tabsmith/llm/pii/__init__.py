"""PII detection and masking using validated pattern matches and a conditional random field."""
