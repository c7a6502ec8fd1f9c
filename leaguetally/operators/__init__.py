"""DataFrame transformations shared by the queries, jobs and streams."""
