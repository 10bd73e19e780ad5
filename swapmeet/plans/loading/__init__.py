"""Feed ingestion: type casting, defaults, validation, keys and restartable loads."""
