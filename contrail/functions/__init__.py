"""Column expressions (rounding rules, NaN handling, safe ratios, dates) and the
probability functions used for regression inference."""
