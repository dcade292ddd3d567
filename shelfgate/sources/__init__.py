"""Export readers and crash-safe output writers."""
