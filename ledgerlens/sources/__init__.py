"""Reading the dealer extracts and storing results."""
