"""Writers whose result does not change when a write is repeated."""
