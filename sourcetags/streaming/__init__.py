"""Structured Streaming versions of the jobs: results stay current as event rows arrive."""
