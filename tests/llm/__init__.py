"""Tests for the corpus operators, mostly against brute-force references on synthetic rows."""
