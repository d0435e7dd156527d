"""Column functions: parsing loan text fields and measuring predictions."""
