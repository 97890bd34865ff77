"""Job orchestration: the view dependency graph, the warehouse build and incremental refreshes."""
