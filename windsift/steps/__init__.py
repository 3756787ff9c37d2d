"""Individual steps of the rebuild exposed as named queries, for debugging unexpected results."""
