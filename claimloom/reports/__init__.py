"""Data quality, cost, care and provider reports, implemented as DataFrame transformations."""
