"""Rating, identity and statement history, and the persisted tables that track it."""
