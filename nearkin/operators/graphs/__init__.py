"""Graph algorithms as joins and aggregations. Edges are ``(node_1, node_2)`` of any orderable type."""
