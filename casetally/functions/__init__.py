"""Column expressions: date labels, sums and ratios, business codes and text helpers."""
