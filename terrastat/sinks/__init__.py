"""Writers for job results: versioned snapshots and batched delivery to receivers."""
