"""Raw input readers and table storage for any file system accessible to the cluster."""
