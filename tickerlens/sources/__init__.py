"""Reading inputs, decoding and fetching news, and writing stage tables."""
