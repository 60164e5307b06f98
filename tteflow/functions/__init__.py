"""Column expressions and distribution tails used by the operators."""
