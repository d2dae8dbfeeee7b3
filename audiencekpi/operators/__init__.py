"""DataFrame operators: catalog, membership, metrics, history and reports."""
