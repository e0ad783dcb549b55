"""Building blocks for exact joins, ordered scans and quantiles that scale under heavy key skew."""
