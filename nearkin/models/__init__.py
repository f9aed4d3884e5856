"""Models trained on moderator verdicts and account behaviour."""
