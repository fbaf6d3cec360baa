"""Models trained on orders and payments: fraud and failure scoring, segmentation and forecasting."""

# Default cutoff (2025-03-24 00:00 UTC). Models train on data before it and predict from it onwards.
STORED_CUTOFF_MS = 1_742_774_400_000
