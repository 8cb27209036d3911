"""Plans of the feed and of the jobs around it, as functions from a catalog to DataFrames."""
