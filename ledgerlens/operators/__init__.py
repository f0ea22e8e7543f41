"""DataFrame -> DataFrame transformations. No operator reads the clock or does I/O."""
