"""Token id encoding, decoding, counting and storage for model training."""
