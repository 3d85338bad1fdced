"""Column-level building blocks: profile text, encoders, vectors and JSON shapes."""
