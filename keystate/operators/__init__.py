"""DataFrame operators: decoding, ordering, latest-per-key, joins, membership."""
