"""DataFrame transformations that do not depend on table names or the system clock."""
