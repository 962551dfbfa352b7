"""Supply flow per station: aggregation to daily and monthly demand, cleaning and time-series analysis."""
