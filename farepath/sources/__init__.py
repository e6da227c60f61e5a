"""Text sources and sinks: feed lines, segment lines, trip lines and daily revenue lines."""
