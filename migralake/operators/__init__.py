"""Schema-independent DataFrame operators used by the domain jobs."""
