"""Data access for the lake, the store, archived tables and shared scratch space."""
