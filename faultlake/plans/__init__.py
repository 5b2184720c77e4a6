"""Bronze, silver and gold loads, table maintenance, and report publishing."""
