"""Source readers. Each returns a DataFrame in which unreadable input is flagged rather than dropped."""
