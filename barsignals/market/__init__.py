"""Trading calendar utilities and bar resampling from trades or finer-grained bars."""
