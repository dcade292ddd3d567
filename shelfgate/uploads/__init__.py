"""Jobs that process dealer CSV uploads, validating each dealer's folder independently."""
