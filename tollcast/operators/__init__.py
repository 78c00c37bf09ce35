"""DataFrame operators: counting, ordering, repair, joins, scaling, profiling and models."""
