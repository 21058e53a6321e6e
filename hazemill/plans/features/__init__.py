"""Feature engineering: lags, rolling statistics, gap filling, weather, splits and sequences."""
