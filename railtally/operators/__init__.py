"""DataFrame transformations that implement the analyses, independent of the storage layout."""
