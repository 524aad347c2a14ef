"""Schema-agnostic DataFrame transformations that perform no table I/O."""
