"""Incremental builds over raw trip files as they land."""
