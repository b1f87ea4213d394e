"""Analytics queries that transform DataFrames of posts into report tables."""
