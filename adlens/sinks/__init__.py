"""Writers for reports, logs, profiles and versioned lookup tables."""
