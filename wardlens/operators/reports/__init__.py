"""Report tables and analyses built on the gold layer."""
