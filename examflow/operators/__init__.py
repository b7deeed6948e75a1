"""Generic DataFrame operators: latest rows, merges, versioning, joins, chains."""
