"""Incremental runs: each stream resumes from its checkpoint, processes its backlog and stops."""
