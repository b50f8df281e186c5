"""End-to-end jobs that read and write paths. Each returns its result as a DataFrame and can be rerun if interrupted."""
