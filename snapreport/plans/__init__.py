"""Report plans: DataFrame-to-DataFrame jobs over the detail and master tables."""
