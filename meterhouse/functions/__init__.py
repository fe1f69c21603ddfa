"""Column expressions: exact decimal arithmetic, wall-clock time and file names."""
