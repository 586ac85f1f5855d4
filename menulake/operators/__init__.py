"""DataFrame operators: joins that survive skew, global numbering, extraction and matching."""
