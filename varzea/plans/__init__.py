"""Jobs over a data folder: read the feeds, run the operators, write tables."""
