"""Graph algorithms implemented as joins and aggregations, without collecting unbounded neighbour lists."""
