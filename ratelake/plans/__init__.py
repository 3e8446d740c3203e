"""Domain logic as DataFrame transformations, composed by batch and streaming jobs."""
