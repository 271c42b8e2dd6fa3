"""Shared test data builders and assertion helpers. All names, phone numbers and addresses are fictitious."""
