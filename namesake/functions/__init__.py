"""Column expressions for names, identifiers, timestamps and similarity."""
