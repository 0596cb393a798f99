"""Storage for tables and intermediate results on the cluster's file system."""
