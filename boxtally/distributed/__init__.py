"""Windows, joins and iterative algorithms that tolerate heavily skewed keys."""
