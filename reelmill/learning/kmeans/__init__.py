"""K-means: Lloyd's algorithm from given initial centres, and multi-restart fits that share passes over the data."""
