"""Table operations of the transaction analytics."""
