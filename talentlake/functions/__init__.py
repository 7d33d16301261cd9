"""Column expressions and rule vocabularies shared by the operators."""
