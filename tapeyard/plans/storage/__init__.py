"""Jobs that create and modify a store: saves, imports, deletes, overviews and maintenance."""
