"""Risk models and mean-variance portfolios."""
