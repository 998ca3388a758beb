"""Models trained on the network. Each is saved as a small table and evaluated on held-out data."""
