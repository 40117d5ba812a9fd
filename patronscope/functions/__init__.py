"""Column expressions and rule vocabularies shared by every job."""
