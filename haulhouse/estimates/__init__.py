"""Approximate aggregations using sketches: fixed-size, mergeable summaries built per partition."""
