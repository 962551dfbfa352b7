"""Planning sheet analysis: yearly supply, prior forecasts and linear baselines."""
