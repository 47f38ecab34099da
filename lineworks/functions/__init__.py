"""Column expressions shared by the operators (tokenizers, field parsers, formats)."""
