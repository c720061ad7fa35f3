"""Generic DataFrame transformations, parameterized by keys, columns and periods."""
