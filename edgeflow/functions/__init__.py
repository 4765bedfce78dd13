"""Column expressions for line parsing, output formatting, tokenization and vectors."""
