"""Models trained on the raw table. Those with a cutoff date train only on rows before it."""
