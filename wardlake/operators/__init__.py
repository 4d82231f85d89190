"""Domain-agnostic DataFrame operators that take their columns as arguments."""
