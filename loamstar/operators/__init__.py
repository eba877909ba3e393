"""Domain-independent DataFrame operators: cleansing, joins, ordering and graphs."""
