"""DataFrame transformations. None reads the system clock; the reference time is passed in as ``as_of``."""
