"""Column expressions: date parsing and naming, label tests and text folding."""
