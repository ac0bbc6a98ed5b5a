"""DataFrame operators of the reporting job, grouped by the input they work on."""
