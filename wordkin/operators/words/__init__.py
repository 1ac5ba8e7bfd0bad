"""Count and score words and word pairs in posts and sentences."""
