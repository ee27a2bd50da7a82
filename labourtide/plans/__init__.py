"""Domain logic expressed as DataFrame transformations. Nothing in this package publishes a table."""
