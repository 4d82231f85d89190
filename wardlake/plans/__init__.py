"""Batch jobs that move records through the Bronze, Silver and Gold layers."""
