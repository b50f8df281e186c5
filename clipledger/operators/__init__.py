"""DataFrame transformations that do not depend on storage paths or modify stored tables."""
