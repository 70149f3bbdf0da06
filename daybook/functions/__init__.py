"""Column functions: business dates, label sets and selectors."""
