"""Multi-step jobs: the two-stage trip and revenue pipeline, and stored trip tables."""
