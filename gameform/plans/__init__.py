"""Baseball domain logic as DataFrame transformations. Jobs persist the results."""
