"""Column-expression building blocks shared by every layer."""
