"""Business rules as DataFrame transformations, with no direct access to stored tables."""
