"""DataFrame-to-DataFrame operators: curves, factors, shocks, valuation, scenarios, reports."""
