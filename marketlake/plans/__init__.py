"""Runnable plans: the warehouse model, batch jobs and the named queries over landed tables."""
