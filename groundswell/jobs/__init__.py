"""Jobs that read from and write to storage. The CLI is a thin wrapper around them."""
