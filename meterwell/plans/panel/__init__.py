"""Region-by-year panel models of consumption, and scenario forecasts based on them."""
