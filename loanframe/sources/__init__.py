"""Readers and writers for the loan book, applications and the model store."""
