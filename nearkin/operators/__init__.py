"""DataFrame-to-DataFrame operators. They do not read input paths or publish outputs."""
