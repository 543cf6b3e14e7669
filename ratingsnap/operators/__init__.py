"""Domain-independent DataFrame operators that are robust to hot keys."""
