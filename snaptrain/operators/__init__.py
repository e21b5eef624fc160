"""DataFrame transformations. None of them modifies a workspace table."""
