"""DataFrame transformations shared by the load plans, reports and streams."""
