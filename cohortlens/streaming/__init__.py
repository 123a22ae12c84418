"""Reports maintained incrementally from log streams."""
