"""DataFrame-to-DataFrame operators: keys, reshaping, dimensions, facts, marts, dashboard queries."""
