"""DataFrame operators: relational reports, text search, graph measures, sketches and learning."""
