"""DataFrame-to-DataFrame operators; each works for all symbols at once."""
