"""Jobs: compositions of operators over the raw feeds of one tenant."""
