"""Customer loyalty: spend, favourites, membership and points."""
