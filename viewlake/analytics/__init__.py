"""Reports on viewers, videos and traffic, computed from the watch history."""
