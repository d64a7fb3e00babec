"""Jobs that turn a corpus of documents into training data: filtering, deduplication, mixing and packing."""
