"""Basketball domain logic as DataFrame transformations. Nothing here modifies a table."""
