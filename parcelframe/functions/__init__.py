"""Column expressions: cleaning, exact rounding, dates and text normalisation."""
