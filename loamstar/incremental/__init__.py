"""Tables updated incrementally from batches of changes instead of by a full reload."""
