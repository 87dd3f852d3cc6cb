"""Column-level building blocks: tokenisers, trace parsers, tweet parsing, tier rules, checksums."""
