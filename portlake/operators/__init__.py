"""DataFrame operators: fact builds, data-quality checks, analytics and approximate summaries."""
