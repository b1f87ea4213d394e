"""Data sources and sinks: input tables, topics, the lake, the warehouse and the search index."""
