"""Input readers for landed tables, raw CSV files and folders on any Hadoop file system."""
