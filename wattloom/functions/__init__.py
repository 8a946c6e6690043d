"""Column expressions for arithmetic, wall-clock time, text, random sampling and load formulas."""
