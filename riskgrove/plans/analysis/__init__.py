"""Ad hoc SQL analysis of persisted tables."""
