"""Readers and writers: input tables, the append-only raw store, file stores."""
