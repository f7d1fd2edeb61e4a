"""Read input tables and write results so that an interrupted job cannot corrupt them."""
