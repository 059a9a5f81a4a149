"""Declared data checks: each finds offending rows; a report counts them."""
