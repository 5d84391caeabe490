"""Sales, product, customer, cancellation and basket reports built from the raw events table."""
