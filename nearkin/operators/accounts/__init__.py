"""Account-level operators built on article matches."""
