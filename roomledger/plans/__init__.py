"""Jobs that combine operators with a store, a database or an export folder."""
