"""Tests for the number of bytes that operators shuffle and store."""
