"""DataFrame -> DataFrame operators of the loan workflow."""
