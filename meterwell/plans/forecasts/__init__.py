"""Monthly demand forecasts per station, model diagnostics, and per-object models."""
