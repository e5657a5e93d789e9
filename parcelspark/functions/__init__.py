"""Column-level building blocks: text cleaning, parcel lists and geometry functions."""
