"""Reports over the stored feeds. String comparisons are exact unless a job documents otherwise."""
