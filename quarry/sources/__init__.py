"""Sources: files, object stores, documents, databases, web fetches and API payloads."""
