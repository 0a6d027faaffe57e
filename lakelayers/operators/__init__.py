"""DataFrame-to-DataFrame transformations. Layer operators accept both batch and streaming input."""
