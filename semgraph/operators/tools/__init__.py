"""Validation and execution of JSON tool call logs."""
