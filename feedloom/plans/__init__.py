"""End-to-end jobs invoked by a scheduler. Each reads its input, writes its tables and is safe to retry."""
