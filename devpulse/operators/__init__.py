"""DataFrame-to-DataFrame steps: collect, decode, dedup, metrics, repairs and
topic health. None reads or writes storage."""
