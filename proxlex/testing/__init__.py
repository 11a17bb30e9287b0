"""Helpers for checking query results against SQL restatements."""
