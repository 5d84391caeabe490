"""DataFrame transformations that define the data model, shared by batch and streaming jobs."""
