"""DataFrame transformations: the joins, aggregations and traversals used to build jobs."""
