"""DataFrame transformations that are independent of storage paths and the current time."""
