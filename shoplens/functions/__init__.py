"""Column expressions shared by the operators: field cutting, id parsing, text lines."""
