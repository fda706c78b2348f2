"""Column expressions: exact money arithmetic, text and date cleaning, and pricing rules."""
